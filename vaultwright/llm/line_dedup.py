"""Remove near-duplicate lines using an exact set-similarity join.

Uses only DataFrame functions. `prefix_join` generates candidate pairs, which are verified against
their full token sets. Two optimizations avoid a quadratic number of pairs in duplicate groups.
First, identical token sets are deduplicated to their first occurrence. Second, lines indexed under
a hot token are compared with a few likely matches up front. This marks most lines in a
near-duplicate group as `settled` (confirmed duplicates), and the main join skips pairs in which
both lines are settled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.columns import any_of, let
from vaultwright.llm import prefix_join
from vaultwright.llm.documents import join_results, text_hash
from vaultwright.operators.frames import union_all
from vaultwright.operators.joins import lookup_join
from vaultwright.operators.sizing import broadcast_if_small, is_small
from vaultwright.session import (
    checkpoint,
    materialize,
    scratch_scope,
    settings,
    working_space,
)

PLACE = ("doc_id", "text_hash", "line_no")
RARE_SPACES = "\t\v\f\r"
# The intermediate tables contain hashes, which do not benefit from dictionary encoding.
PLAIN_ENCODING = {"parquet.enable.dictionary": "false"}


def dedupe_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Remove lines whose token set has at least `percent` Jaccard similarity to an earlier line's.

    Text is split on line feeds. Each line is lowercased and tokenized on ASCII whitespace, and
    tokens are compared by 64-bit hash. Lines are ordered by `doc_id` (nulls first), then by
    position in the text; an earlier line counts as a match even if it is itself removed. Lines
    without tokens are preserved, as are null and empty texts. Rows with the same id and text are
    treated as one document and get the same result; other rows sharing an id are ordered by text
    hash.

    Returns:
        One row per input row: `document` (a struct of the original columns), `text` (without the
        removed lines), `n_lines`, `n_removed` and `emptied` (whether all its words were removed).
    """
    if not 0 < percent <= 100:
        raise ValueError("the similarity is a whole percentage above 0")
    with working_space(documents.sparkSession), settings(
        documents.sparkSession, PLAIN_ENCODING
    ):
        lines = checkpoint(_tokenize_lines(documents))
        distinct_lines = prefix_join.sketch_sets(lines, PLACE, percent)
        hot_tokens = materialize(
            prefix_join.find_hot_tokens(distinct_lines, percent), "crowds"
        )

        settled = _verify_pairs(
            prefix_join.generate_likely_pairs(distinct_lines, hot_tokens, percent),
            lines,
            percent,
        )
        candidates = prefix_join.generate_candidate_pairs(
            _with_settled_flag(distinct_lines, settled), hot_tokens, percent
        )
        duplicates = settled.union(_verify_pairs(candidates, lines, percent))
        bitmaps = materialize(
            _build_kept_line_bitmaps(distinct_lines, duplicates), "kept", keep=True
        )
    # The bitmaps are small per document, and a hash join on them avoids sorting the texts.
    bitmaps = (
        F.broadcast(bitmaps) if is_small(bitmaps) else bitmaps.hint("shuffle_hash")
    )
    return _rebuild_documents(join_results(documents, bitmaps, "left"))


def _tokenize_lines(documents: DataFrame) -> DataFrame:
    # Splitting on or searching for a single character is much cheaper than using a regex.
    text = F.col("text")
    has_rare_space = any_of(map(text.contains, RARE_SPACES))
    normalized = F.when(has_rare_space, F.regexp_replace(text, f"[{RARE_SPACES}]", " "))
    normalized = F.lower(normalized.otherwise(text))
    texts = documents.select(
        "doc_id", text_hash(), F.split(normalized, "\n").alias("lines")
    )
    exploded = F.posexplode_outer("lines").alias("line_no", "line")
    lines = texts.select("doc_id", "text_hash", exploded).filter(F.isnotnull("line"))
    hashes = F.transform(F.split("line", " "), lambda word: F.xxhash64(word))
    tokens = F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit(""))).alias(
        "tokens"
    )
    lines = lines.select(
        F.monotonically_increasing_id().alias("line_id"), *PLACE, tokens
    )
    return lines.withColumn("size", F.size("tokens"))


def _with_settled_flag(distinct_lines: DataFrame, settled: DataFrame) -> DataFrame:
    """Add the `settled` flag. A non-broadcast join is materialized for reuse across passes."""
    flags = broadcast_if_small(settled.select("line_id", F.lit(True).alias("settled")))
    flagged = (
        distinct_lines.drop(*PLACE)
        .join(flags, "line_id", "left")
        .fillna({"settled": False})
    )
    return flagged if is_small(settled) else materialize(flagged, "marked")


def _build_kept_line_bitmaps(
    distinct_lines: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Build a per-document `kept` bitmap marking first occurrences with no earlier match."""
    word_index = F.shiftright("line_no", 6).alias("word")
    mask = prefix_join.single_bit_mask(F.col("line_no"))
    line_masks = union_all(
        df.select("doc_id", "text_hash", word_index, mask.alias(name))
        for name, df in [("first", distinct_lines), ("matched", duplicates)]
    )
    unmatched = F.bit_or("first").bitwiseXOR(F.zeroifnull(F.bit_or("matched")))
    bitmap_words = line_masks.groupBy("doc_id", "text_hash", "word").agg(
        unmatched.alias("bits")
    )

    def to_dense_array(word_map: Column) -> Column:
        indices = F.sequence(F.lit(0), F.array_max(F.map_keys(word_map)))
        return F.transform(indices, lambda index: F.try_element_at(word_map, index))

    bitmap = let(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))), to_dense_array
    )
    return (
        bitmap_words.filter("bits != 0")
        .groupBy("doc_id", "text_hash")
        .agg(bitmap.alias("kept"))
    )


def _verify_pairs(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Verify (`one`, `other`) pairs against their full token sets.

    Returns:
        The position and id of the later line in each matching pair.
    """
    line = F.struct(F.struct(*PLACE, "line_id").alias("place"), "size", "tokens").alias(
        "line"
    )
    left = F.col("one_line")
    right = F.col("other_line")
    overlap = F.size(F.array_intersect(left.tokens, right.tokens))
    with scratch_scope(lines.sparkSession):
        enriched = pairs = materialize(pairs, "pairs")
        candidate_lines = lines.filter(
            _build_bitmap_filter(pairs, prefix_join.lookup_table_size(lines) // 8)
        )
        candidate_lines = materialize(candidate_lines.select("line_id", line), "paired")
        for join_key in pairs.columns:
            lookup = candidate_lines.toDF(join_key, f"{join_key}_line")
            enriched = lookup_join(
                enriched, lookup, join_key, profile=pairs, salt_by=pairs.columns
            )
        matches = enriched.filter(
            prefix_join.meets_jaccard_threshold(overlap, left.size, right.size, percent)
        )
        duplicates = matches.select(
            F.greatest(left.place, right.place).alias("place")
        ).select("place.*")
        return materialize(duplicates.distinct(), "matches", keep=True)


def _build_bitmap_filter(pairs: DataFrame, n_words: int) -> Column:
    """Build a fixed-size bitmap filter on `line_id` to prune most lines before a shuffle."""
    id_hash = F.hash("line_id")
    word_index = F.pmod(F.shiftright(id_hash, 6), n_words)
    mask = prefix_join.single_bit_mask(id_hash)
    line_ids = pairs.select(F.explode(F.array(*pairs.columns)).alias("line_id"))
    bitmap = prefix_join.build_lookup_table(line_ids.select(word_index, mask), n_words)
    return F.get(bitmap, word_index).bitwiseAND(mask) != 0


def _rebuild_documents(documents: DataFrame) -> DataFrame:
    def should_keep(line: Column, line_no: Column) -> Column:
        bits = F.zeroifnull(F.get("kept", F.shiftright(line_no, 6)))
        return (F.getbit(bits, line_no % 64) == 1) | ~line.rlike(r"\S")

    def filter_lines(lines: Column) -> Column:
        return F.struct(
            F.filter(lines, should_keep).alias("lines"), F.size(lines).alias("n_before")
        )

    text = F.col("document.text")
    filtered = F.when(text.isNotNull(), let(F.split(text, "\n"), filter_lines))
    n_removed = F.zeroifnull(F.col("new.n_before") - F.size("new.lines")).cast("long")
    return documents.withColumn("new", filtered).select(
        "document",
        F.array_join("new.lines", "\n").alias("text"),
        F.zeroifnull("new.n_before").cast("long").alias("n_lines"),
        n_removed.alias("n_removed"),
        (F.isnull("kept") & (n_removed > 0)).alias("emptied"),
    )
