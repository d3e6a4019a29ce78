"""Match URLs against allowlists and blocklists using a Bloom filter cascade instead of a join.

Every rule that could match a URL is enumerated as a key. The keys of all pages form the cascade's
universe, so lookups are exact. Pages are never shuffled, so skewed hosts add no cost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from vaultwright.functions.columns import array_literal
from vaultwright.llm.bloom_cascade import BloomCascade, build_cascade, fingerprint
from vaultwright.llm.ragged import Ragged, lengths_to_bounds
from vaultwright.session import materialize

VERDICTS = ("allow", "block")
# A cascade takes two to five bytes per rule.
RULES_PER_CASCADE = 10_000_000
URL_PARTS = r"://([^/?#]*)([^?#]*)"
RULE_PARTS = r"(?s)([^/]*)(.*)"


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Assign each page the verdict of the longest rule that matches its `url`.

    The host runs from the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased, and the
    path from there up to `?` or `#`. Both are empty if the URL is null or has no `://`. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. Ties in length go
    to block, then to the lexicographically greater rule. Every page produces one output row, even
    if it is a duplicate or has a null ID. Other columns are ignored.

    Args:
        pages: rows with `page_id` and `url`, which must not change during evaluation.
        rules: rows with a `rule` like `example.com/de/` and a `verdict`, allow or block. Rows
            without a host or a valid verdict match nothing. One cascade is built per
            `RULES_PER_CASCADE` rules and broadcast for one pass over the pages.
        default: the verdict when no rule matches.

    Returns:
        `page_id`, `host`, `path`, `rule` (null if none matches) and `verdict`.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rules = rules.select("verdict", *_parse_host_and_path("rule", RULE_PARTS)).filter(
        "host != ''"
    )
    n_rules, depths, lengths = rules.select(
        F.count("*"),
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
    ).first()
    rule_keys = rules.select(
        _key(_rule_entry(F.concat("host", "path"), F.col("verdict"))).alias("key")
    )

    rows = pages.select("page_id", *_parse_host_and_path("url", URL_PARTS))
    rows = rows.withColumn("entries", _candidate_entries(depths or [1], lengths or [0]))
    n_parts = math.ceil(n_rules / RULES_PER_CASCADE) or 1
    for part in range(n_parts):
        rows = _drop_unmatched_entries(
            materialize(rows, "urls") if part else rows, rule_keys, part, n_parts
        )

    best_match = F.array_max("entries")
    verdict = F.coalesce(best_match["verdict"], F.lit(default)).alias("verdict")
    return rows.select(
        "page_id", "host", "path", best_match["rule"].alias("rule"), verdict
    )


def _parse_host_and_path(column: str, pattern: str) -> list[Column]:
    host, path = (
        F.regexp_extract(F.ifnull(column, F.lit("")), pattern, part) for part in (1, 2)
    )
    return [
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _rule_entry(rule: Column, verdict: Column) -> Column:
    """Build a struct of a rule and its verdict, ordered so that the maximum takes precedence."""
    return F.struct(
        F.length(rule).alias("length"), verdict.alias("verdict"), rule.alias("rule")
    )


def _key(entry: Column) -> Column:
    return fingerprint(F.concat_ws(" ", entry["verdict"], entry["rule"]))


def _candidate_entries(depths: Sequence[int], lengths: Sequence[int]) -> Column:
    """Enumerate the entries that could match a page, for the given host depths and path lengths."""
    hosts = F.transform(
        array_literal(depths, IntegerType()),
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    paths = F.transform(
        array_literal(lengths, IntegerType()), lambda size: F.left("path", size)
    )

    def build_host_entries(host: Column) -> Column:
        def build_path_entries(path: Column) -> Column:
            return F.array(
                *(
                    _rule_entry(F.concat(host, path), F.lit(verdict))
                    for verdict in VERDICTS
                )
            )

        return F.flatten(F.transform(F.array_distinct(paths), build_path_entries))

    return F.flatten(F.transform(F.array_distinct(hosts), build_host_entries))


def _drop_unmatched_entries(
    rows: DataFrame, rule_keys: DataFrame, part: int, n_parts: int
) -> DataFrame:
    """Remove the `entries` in one partition of the key space that are not in `rule_keys`."""

    def in_partition(key: Column) -> Column:
        return F.pmod(key["high"], n_parts) == part

    keys = F.transform("entries", _key)
    universe = rows.select(F.explode(keys).alias("key"))
    cascade = build_cascade(
        *(df.filter(in_partition(F.col("key"))) for df in (rule_keys, universe))
    )
    cascade_bc = rows.sparkSession.sparkContext.broadcast(cascade)
    probe_udf = F.arrow_udf(
        lambda batch: _probe_cascade(cascade_bc.value, batch), "array<boolean>"
    )
    filtered = F.filter(
        "entries", lambda entry, i: F.get("is_listed", i) | ~in_partition(_key(entry))
    )
    return (
        rows.withColumn("is_listed", probe_udf(keys))
        .withColumn("entries", filtered)
        .drop("is_listed")
    )


def _probe_cascade(cascade: BloomCascade, keys: pa.Array) -> pa.Array:
    bounds = lengths_to_bounds(keys.value_lengths().to_numpy())
    return Ragged(cascade.contains(keys.flatten()), bounds).to_lists()
