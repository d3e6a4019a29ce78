"""Candidate filtering for an exact set-similarity join of lines, using the DataFrame API.

This follows PPJoin (Xiao, Wang, Lin and Yu, WWW 2008). Tokens are sorted by ascending corpus
frequency, and two similar lines must share a token within short prefixes of that order. The join
key includes a length class, so lines of very different lengths are never compared. The join
condition prunes most remaining pairs with length, positional and bitmap filters
(Sandes, Teodoro and Melo, "Bitmap Filter", 2017).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vaultwright.functions.columns import array_literal
from vaultwright.operators.frames import first_per_key, union_all
from vaultwright.operators.joins import lookup_join
from vaultwright.operators.sizing import is_small, stored_bytes
from vaultwright.session import materialize, settings

Line = Column | Mapping[str, Column]

SKETCH = ("line_id", "size", "bitmap", "half_bitmap")
# Lookup tables get one slot per BYTES_PER_SLOT of input, clamped to these limits.
BYTES_PER_SLOT = 256
MIN_SLOTS = 2**10
MAX_SLOTS = 2**19
# Each counting task shuffles up to one full lookup table, so its input should be much larger.
BYTES_PER_COUNTING_TASK = 128 * 1024 * 1024
# A single 64-bit bitmap is a weak filter for lines with many more than 64 tokens.
LONG_LINE = 64
# Spark interprets lambdas, so the bitmap expression unrolls this many tokens to use codegen.
COMPILED_TOKENS = 128
# A token is hot if it is in more than CROWD short prefixes or needs multiple salt buckets (lanes).
CROWD, LINES_PER_LANE = 128, 4096
CROWD_SAMPLE_STEP = 11
# Large joins run in this many passes, each of which shuffles only its subset of the tokens.
JOIN_TURNS = 3


def sketch_sets(
    lines: DataFrame, order: Sequence[str], threshold_pct: int
) -> DataFrame:
    """Materialize the first line per token set, replacing `tokens` with bitmaps and a `prefix`."""
    size = F.col("size")
    prefix = F.slice(
        "ordered", 1, _prefix_length(_ceil_fraction(size, threshold_pct, 100))
    )
    sketch_columns = {
        "set_hash": F.xxhash64("ordered"),
        "bitmap": _xor_bitmap("1L"),
        "half_bitmap": F.when(
            size > LONG_LINE, _xor_bitmap("shiftrightunsigned({token}, 63)")
        ),
        "prefix": prefix.cast("array<int>"),
    }
    slot_bits = lookup_table_size(lines).bit_length() - 1
    required_conf = {
        # The casts intentionally truncate each hash to its lower 32 bits.
        "spark.sql.ansi.enabled": "false",
        # The frequency table is an uncorrelated subquery, so it is never inlined in the plan.
        "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(slot_bits),
        "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    }
    with settings(lines.sparkSession, required_conf):
        ordered = lines.filter(size > 0).withColumn(
            "ordered", _sort_tokens_by_frequency(lines, slot_bits)
        )
        sketches = ordered.withColumns(sketch_columns).drop("tokens", "ordered")
        deduplicated = first_per_key(sketches, ["set_hash", "bitmap"], order)
        return materialize(deduplicated.drop("set_hash"), "firsts")


def find_hot_tokens(sketches: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each hot `token` with its salt bucket counts for the smaller and larger join sides.

    The counts are estimated from a sample. They affect only partitioning, never the join result.
    """
    sample = sketches.filter(F.pmod(F.hash("line_id"), CROWD_SAMPLE_STEP) == 0)
    postings = _build_postings(sample, threshold_pct, as_smaller=False)
    n_smaller = CROWD_SAMPLE_STEP * F.count_if(
        F.col("position") < F.col("short_prefix")
    )
    n_larger = CROWD_SAMPLE_STEP * F.count("*")
    salt_counts = postings.groupBy("token").agg(
        F.when(n_smaller > CROWD, _ceil_fraction(n_smaller, 1, LINES_PER_LANE)).alias(
            "smaller_lanes"
        ),
        _ceil_fraction(n_larger, 1, LINES_PER_LANE).alias("larger_lanes"),
    )
    return salt_counts.filter("smaller_lanes IS NOT NULL OR larger_lanes > 1")


def generate_likely_pairs(
    sketches: DataFrame, hot_tokens: DataFrame, threshold_pct: int
) -> DataFrame:
    """Pair each line with the first and previous lines in each of its hot-token salt buckets."""
    postings = _build_postings(sketches, threshold_pct, as_smaller=True)
    hot_tokens = hot_tokens.select("token", "smaller_lanes").dropna()
    postings = lookup_join(postings, hot_tokens, "token", salt_by=["line_id"])
    postings = postings.withColumn(
        "lane", F.pmod(F.hash("token", "line_id"), "smaller_lanes")
    )

    window = Window.partitionBy("token", "lane").orderBy("doc_id", "line_id")
    line = F.struct(*SKETCH)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    candidates = {
        "previous": F.lag(line).over(window),
        "first": F.nth_value(line, 1).over(running_window),
    }
    match_ids = [
        F.when(_may_match(line, c, threshold_pct), c.line_id)
        for c in map(F.col, candidates)
    ]
    paired = postings.withColumns(candidates).filter(F.isnotnull("previous"))
    paired = paired.filter(F.isnotnull(F.coalesce(*match_ids)))
    pairs = paired.select("line_id", F.explode(F.array(*match_ids))).toDF(
        "one", "other"
    )
    return pairs.dropna().distinct()


def generate_candidate_pairs(
    sketches: DataFrame, hot_tokens: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return all (`one`, `other`) pairs that pass the filters, unless both lines are `settled`."""
    smaller = _unpack_posting("smaller")
    larger = _unpack_posting("larger")
    sizes = (smaller["size"], larger["size"])
    extra = _extra_matches(smaller["size"])
    tiebreak = F.when(sizes[0] == sizes[1], smaller["line_id"] < larger["line_id"])
    remaining_tokens = F.least(
        *(line["size"] - line["position"] for line in (smaller, larger))
    )
    # The cheapest check goes first and prunes nearly all pairs: an upper bound on differing tokens.
    hamming_distance = F.bit_count(smaller["bitmap"].bitwiseXOR(larger["bitmap"]))
    is_candidate = (
        (hamming_distance * threshold_pct <= sizes[0] * (100 - threshold_pct))
        & _may_match(smaller, larger, threshold_pct)
        & meets_jaccard_threshold(extra + remaining_tokens, *sizes, threshold_pct)
        & tiebreak.otherwise(sizes[0] < sizes[1])
        & ~(smaller["settled"] & larger["settled"])
    )

    n_passes = 1 if is_small(sketches) else JOIN_TURNS
    partial_counts = []
    for pass_index in range(n_passes):
        in_pass = F.pmod("token", n_passes) == pass_index
        left, right = (
            _salt_postings(
                _postings_with_length_class(sketches, threshold_pct, side).filter(
                    in_pass
                ),
                hot_tokens,
                side,
            )
            for side in (True, False)
        )
        matches = (
            left.alias("smaller")
            .join(right.alias("larger"), "key")
            .filter(is_candidate)
        )
        pair_counts = matches.groupBy(
            smaller["line_id"], larger["line_id"], extra
        ).count()
        partial_counts.append(
            materialize(pair_counts.toDF("one", "other", "extra", "shared"), "shared")
        )
    totals = (
        union_all(partial_counts)
        .groupBy("one", "other", "extra")
        .agg(F.sum("shared").alias("shared"))
    )
    return totals.filter("shared > extra").select("one", "other")


def meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold_pct: int
) -> Column:
    """Check whether two sets sharing `overlap` tokens meet the Jaccard similarity threshold."""
    return (
        overlap.cast("long") * (100 + threshold_pct)
        >= (size.cast("long") + other_size) * threshold_pct
    )


def lookup_table_size(lines: DataFrame) -> int:
    """Return the size of a lookup table sent to every task: a power of two up to `MAX_SLOTS`."""
    target_slots = min(max(stored_bytes(lines) / BYTES_PER_SLOT, MIN_SLOTS), MAX_SLOTS)
    return 2 ** (int(target_slots) - 1).bit_length()


def single_bit_mask(number: Column) -> Column:
    """Return a long with one bit set, at the position given by the low six bits of `number`."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), number)


def build_lookup_table(entries: DataFrame, n_slots: int) -> Column:
    """Build an array, as a scalar subquery, by OR-ing the (slot, bits) entries for each slot."""
    zeros = entries.sparkSession.range(n_slots, numPartitions=1).select(
        "id", F.lit(0).cast("byte")
    )
    merged = (
        entries.union(zeros).toDF("slot", "bits").groupBy("slot").agg(F.bit_or("bits"))
    )
    sorted_entries = F.sort_array(F.collect_list(F.struct("slot", "bits")))
    return merged.toDF("slot", "bits").select(sorted_entries.bits).scalar()


def _xor_bitmap(bit_template: str) -> Column:
    """Build a bitmap by XOR-ing one bit per token at the position given by the token's hash.

    `bit_template` is a SQL expression for the bit value and may use a `{token}` placeholder.
    """

    def shift_bit(token: str) -> str:
        return f"shiftleft({bit_template.format(token=token)}, int({token}))"

    def unroll_xor(start: int, end: int) -> str:
        if end - start == 1:
            return shift_bit(f"tokens[{start}]")
        middle = (start + end) // 2
        upper_half = f"if(size > {middle}, {unroll_xor(middle, end)}, 0L)"
        return f"({unroll_xor(start, middle)} ^ {upper_half})"

    tail_tokens = f"slice(tokens, {COMPILED_TOKENS + 1}, size)"
    tail_xor = (
        f"aggregate({tail_tokens}, 0L, (bits, token) -> bits ^ {shift_bit('token')})"
    )
    return F.expr(
        f"{unroll_xor(0, COMPILED_TOKENS)} ^ if(size > {COMPILED_TOKENS}, {tail_xor}, 0L)"
    )


def _sort_tokens_by_frequency(lines: DataFrame, slot_bits: int) -> Column:
    """Sort each line's `tokens` rarest first, encoding the frequency class in the top byte.

    Frequencies are counted over all lines in a bounded hash table. Collisions can overestimate a
    token's frequency, but the join is exact under any consistent ordering.
    """

    def get_slot(token: Column) -> Column:
        return F.shiftrightunsigned(token, 64 - slot_bits)

    n_partitions = int(min(stored_bytes(lines) / BYTES_PER_COUNTING_TASK, 2**30))
    n_partitions = max(n_partitions, lines.sparkSession.sparkContext.defaultParallelism)
    tokens = lines.coalesce(n_partitions).select(F.explode("tokens").alias("token"))
    counts = tokens.groupBy(get_slot(F.col("token")).cast("int").alias("slot")).count()
    # Use one byte per slot so the table fits in the CPU cache.
    log_frequency = F.floor(2 * F.log2("count")).cast("byte")
    frequency_table = build_lookup_table(
        counts.select("slot", log_frequency), 2**slot_bits
    )
    top_bytes = array_literal((i << 56 for i in range(128)), LongType())

    def encode_token(token: Column) -> Column:
        encoded = top_bytes[frequency_table[get_slot(token)]].bitwiseOR(
            F.shiftrightunsigned(token, 8)
        )
        return _as_non_nullable(encoded)

    return F.sort_array(F.transform("tokens", encode_token))


def _as_non_nullable(number: Column) -> Column:
    """Return a non-nullable long so Spark can sort and compare it without null checks."""
    return F.coalesce(number, F.lit(0).cast("long"))


def _ceil_fraction(value: Column, numerator: int, denominator: int) -> Column:
    return F.ceil(value.cast("long") * numerator / denominator).cast("int")


def _extra_matches(size: Column) -> Column:
    """Return the extra prefix length and required matches for lines too long for both bitmaps."""
    return F.shiftright(size, LONG_LINE.bit_length())


def _prefix_length(min_overlap: Column) -> Column:
    return F.col("size") - min_overlap + 1 + _extra_matches(F.col("size"))


def _build_postings(
    sketches: DataFrame,
    threshold_pct: int,
    *,
    as_smaller: bool,
    least_partner: str = "size",
) -> DataFrame:
    """Explode each prefix into one row per `token`.

    The smaller line of a pair needs a shorter prefix, which shrinks as the other line's minimum
    size (`least_partner`) grows. Lines so short that only an identical set can match are dropped.
    """
    size = F.col("size")
    prefix = F.slice("prefix", 1, "short_prefix") if as_smaller else "prefix"
    short_prefix = _prefix_length(
        _ceil_fraction(size + F.col(least_partner), threshold_pct, 100 + threshold_pct)
    )
    lines = sketches.filter(_ceil_fraction(size + 1, threshold_pct, 100) <= size)
    lines = lines.withColumn("short_prefix", short_prefix)
    return lines.select("*", F.posexplode(prefix).alias("position", "token")).drop(
        "prefix"
    )


def _postings_with_length_class(
    sketches: DataFrame, threshold_pct: int, as_smaller: bool
) -> DataFrame:
    """Build postings with a log2 `length_class`. Pairs join on the class of the larger line."""

    def get_length_class(size: Column) -> Column:
        return F.floor(F.log2(size + 0.5)).cast("int")

    size = F.col("size").cast("long")
    if not as_smaller:
        classified = sketches.withColumn("length_class", get_length_class(size))
        return _build_postings(classified, threshold_pct, as_smaller=False)
    candidate_classes = F.sequence(
        get_length_class(size), get_length_class(F.floor(size * 100 / threshold_pct))
    )
    classified = sketches.withColumn("length_class", F.explode_outer(candidate_classes))
    classified = classified.withColumn(
        "partner", F.greatest(size, single_bit_mask(F.col("length_class")))
    )
    return _build_postings(
        classified, threshold_pct, as_smaller=True, least_partner="partner"
    )


def _salt_postings(
    postings: DataFrame, hot_tokens: DataFrame, as_smaller: bool
) -> DataFrame:
    """Pack postings into narrow rows for the shuffle, keyed by salt, length class and token.

    For hot tokens, larger lines get negative salts and settled smaller lines get positive salts.
    Only unsettled lines are replicated across the other side's salts, so a cluster of near
    duplicates neither joins with itself nor skews a single task.
    """
    n_smaller_salts = F.col("smaller_lanes")
    n_larger_salts = F.col("larger_lanes")
    line_hash = F.hash("line_id")
    settled = F.col("settled")
    has_smaller_salts = n_smaller_salts.isNotNull()
    salts = F.when(n_larger_salts.isNull(), F.array(F.lit(0)))
    if as_smaller:
        salts = salts.when(
            settled & has_smaller_salts, F.array(1 + F.pmod(line_hash, n_smaller_salts))
        )
        salts = salts.otherwise(F.sequence(-n_larger_salts, F.lit(-1)))
    else:
        own_salt = F.array(-1 - F.pmod(line_hash, n_larger_salts))
        replicated_salts = F.concat(own_salt, F.sequence(F.lit(1), n_smaller_salts))
        salts = salts.when(~settled & has_smaller_salts, replicated_salts).otherwise(
            own_salt
        )
    postings = lookup_join(postings, hot_tokens, "token", "left", salt_by=["line_id"])
    position_and_flag = 2 * F.col("position") + F.col("settled").cast("int")
    salt_and_class = F.shiftleft(F.col("lane").cast("long"), 6) + F.col("length_class")
    fields = {
        "key": F.shiftleft(salt_and_class, 32) + F.col("token"),
        "shape": F.shiftleft(F.col("size").cast("long"), 32) + position_and_flag,
        "line_id": F.col("line_id"),
        "bitmap": F.col("bitmap"),
    }
    non_null_columns = [
        _as_non_nullable(field).alias(name) for name, field in fields.items()
    ]
    return postings.withColumn("lane", F.explode(salts)).select(
        *non_null_columns, "half_bitmap"
    )


def _unpack_posting(alias: str) -> Line:
    """Unpack the fields of the `_salt_postings` output with the given alias."""
    packed = F.col(f"{alias}.shape")
    return {
        "size": F.shiftright(packed, 32),
        "position": F.shiftright(packed.bitwiseAND(2**32 - 1), 1),
        "settled": packed.bitwiseAND(1) == 1,
        **{
            name: F.col(f"{alias}.{name}")
            for name in ("line_id", "bitmap", "half_bitmap")
        },
    }


def _may_match(one: Line, other: Line, threshold_pct: int) -> Column:
    """Apply the bitmap and length filters. Each differing bit implies a token in only one line."""
    bitmap_diff = one["bitmap"].bitwiseXOR(other["bitmap"])
    half_diff = F.zeroifnull(one["half_bitmap"].bitwiseXOR(other["half_bitmap"]))
    min_distance = F.bit_count(half_diff) + F.bit_count(
        bitmap_diff.bitwiseXOR(half_diff)
    )
    min_distance = F.greatest(min_distance, F.abs(one["size"] - other["size"])).cast(
        "long"
    )
    total_size = one["size"].cast("long") + other["size"]
    return min_distance * (100 + threshold_pct) <= total_size * (100 - threshold_pct)
