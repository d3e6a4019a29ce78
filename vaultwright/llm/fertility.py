"""Quality filtering by tokenizer fertility: reject documents that are outliers in their peer group.

Peers share a language, script and length class; length matters because short texts cannot reach a
high token entropy. If a class is too small, its bands (accepted ranges) fall back to the language's
other classes, then the whole script, then the script's fixed limits, so every document is evaluated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.columns import concat_matching_names
from vaultwright.llm import consensus
from vaultwright.llm.documents import join_results, text_hash
from vaultwright.llm.tasks import Columns, arrow_schema, ship_library, make_text_udf
from vaultwright.llm.text_measures import METRICS_SCHEMA, TextMetricsCalculator
from vaultwright.llm.tokens import resident, vocabulary_path
from vaultwright.operators.joins import lookup_join
from vaultwright.session import materialize, working_space

# Minimum distance from the peer median to either bound of a band, in the metric's own units.
MIN_MARGINS = {
    "chars_per_token": 0.3,
    "chars_per_byte_token": 0.3,
    "fallback_share": 0.1,
    "token_entropy": 0.4,
}
# A script's median reflects its dominant language, so widen its bands to accommodate the others.
SCRIPT_MARGIN_FACTOR = 1.75
# The ratio metrics are independent of text length; entropy is not.
RATIOS = ("chars_per_token", "chars_per_byte_token", "fallback_share")
ENTROPY = "token_entropy"
# Two length classes per doubling of the token count, up to the maximum string length.
N_LENGTH_CLASSES = 66
# Doubling the token count adds at most one bit of entropy, so each class adds at most half a bit.
BITS_PER_CLASS = 0.5
# Fallback for texts without peers: the expected range of each of the `RATIOS` for prose in a script.
# Tokenizers may encode the other scripts byte by byte, at three tokens per character.
FIXED_LIMITS = {
    ("latin",): ((0.7, 10.0), (0.7, 10.0), (0.0, 0.4)),
    ("greek", "cyrillic", "hebrew", "arabic"): ((0.6, 10.0), (0.45, 10.0), (0.0, 0.4)),
}
DEFAULT_LIMITS = ((0.27, 10.0), (0.27, 10.0), (0.0, 1.0))
MIN_ENTROPY = 3.0
# Cells whose median deviates by more than this fraction of a band's margin are excluded from the fit.
TOLERATED_SHARE = 0.5
# Hash sources into slots so that a language's cells fit in one task regardless of source cardinality.
SOURCE_SLOTS = 1024
# Sentinel for both the slot that pools a class's small sources and the class that pools all lengths.
POOLED_SLOT = -1

CELL_KEY = ("peers", "length_class", "slot")
CELL_SCHEMA = "peers string, length_class long, slot long"
BAND_FIELDS = ", ".join(
    f"{name}: struct<low: double, high: double>" for name in MIN_MARGINS
)
BANDS_SCHEMA = f"peers string, length_class long, bands struct<{BAND_FIELDS}>"


@dataclass(frozen=True)
class FertilityRules:
    """Tokenizer vocabularies and thresholds for the fertility filter.

    Attributes:
        piece_model: a SentencePiece model with byte fallback.
        rank_file: a byte-level vocabulary in tiktoken's format, for `chars_per_byte_token`.
        min_words: minimum word count; shorter documents are always rejected.
        max_repeat_percent: maximum percentage of a document's words allowed in repeated trigrams.
        min_peers: minimum number of distinct texts required to fit a band.
        spreads: band margin, as a multiple of the distance from the median to the nearer quartile.
    """

    piece_model: str = "piece_bpe_32k.model"
    rank_file: str = "byte_bpe_multi_50k.tiktoken"
    min_words: int = 50
    max_repeat_percent: int = 50
    min_peers: int = 20
    spreads: float = 6.0


def rate_documents(
    documents: DataFrame, rules: FertilityRules = FertilityRules()
) -> DataFrame:
    """Compute metrics on each full `text`, fit bands on the corpus, and apply them to each document.

    A null or empty text has no words and is rejected. A null `lang` falls back to the script's bands.
    A script with too few texts to fit a band falls back to `FIXED_LIMITS`. Each input row yields one
    output row, including duplicates and rows with a null id. The `source` column is optional; rows
    without one are treated as a single source. Other columns are ignored.

    Returns:
        The columns of `measure_documents` except `source`; `outside`, the comma-separated names of
        the metrics outside their band; and `kept`.
    """
    with working_space(documents.sparkSession):
        metrics = materialize(
            measure_documents(documents, rules), "measures", keep=True
        )
        bands = materialize(fit_bands(metrics, rules), "bands", keep=True)
    return apply_bands(metrics.drop("source"), bands)


def drop_rejected(
    documents: DataFrame, rules: FertilityRules = FertilityRules()
) -> DataFrame:
    """Return the documents accepted by `rate_documents`, preserving all columns."""
    accepted_df = rate_documents(documents, rules).filter("kept")
    return join_results(documents, accepted_df, "left_semi").select("document.*")


def measure_documents(
    documents: DataFrame, rules: FertilityRules = FertilityRules()
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `lang`, `source`, the `METRICS_SCHEMA` columns and `base_failed`."""
    paths = [vocabulary_path(name) for name in (rules.piece_model, rules.rank_file)]

    def measure(texts: pa.Array) -> Columns:
        return resident(TextMetricsCalculator, *paths).measure(texts)

    metrics = make_text_udf(documents.sparkSession, measure, METRICS_SCHEMA)(
        "text"
    ).alias("measures")
    source = (F.col("source") if "source" in documents.columns else F.lit(None)).cast(
        "string"
    )
    df = documents.select(
        "doc_id", text_hash(), "lang", source.alias("source"), metrics
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    df = df.select("doc_id", "text_hash", "lang", "source", "measures.*")
    return df.withColumn("base_failed", base_failed)


def fit_bands(
    metrics: DataFrame, rules: FertilityRules = FertilityRules()
) -> DataFrame:
    """Fit the accepted range of each metric, grouped by `peers` and `length_class`.

    Exact quartiles are computed on values rounded to two decimals, so aggregation state stays small
    regardless of group size. Texts are deduplicated. A cell (one source and length class) contributes
    only if its medians agree with the `consensus` of all cells. Excluded texts are still evaluated.
    """
    ship_library(metrics.sparkSession)

    def drop_outliers(cells: pa.Table) -> pa.Table:
        return _drop_outlier_cells(
            cells.sort_by([(key, "ascending") for key in CELL_KEY]), rules
        )

    def fit_group_bands(classes: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(_fit_class_bands(classes, rules), schema)

    schema = arrow_schema(BANDS_SCHEMA)
    members = materialize(_assign_cells(metrics, rules), "members")
    cells = (
        _compute_quartiles(members, *CELL_KEY)
        .groupBy("peers")
        .applyInArrow(drop_outliers, CELL_SCHEMA)
    )
    cells = materialize(cells, "cells")
    inliers = lookup_join(members, cells, CELL_KEY, "left_semi", salt_by=["text_hash"])
    inliers = inliers.withColumn(
        "length_class", F.explode(F.array("length_class", F.lit(POOLED_SLOT)))
    )
    classes = _compute_quartiles(inliers, "peers", "length_class").filter(
        F.col("size") >= rules.min_peers
    )
    return classes.groupBy("peers").applyInArrow(fit_group_bands, BANDS_SCHEMA)


def apply_bands(metrics: DataFrame, bands: DataFrame) -> DataFrame:
    """Add the `outside` and `kept` columns. The bands may be fitted on a separate, trusted corpus."""
    df = keyed_df = metrics.withColumns(
        {"length_class": _length_class(), "language": _peer_groups()[0]}
    )
    for group_col in ("language", "script"):
        group_bands = bands.toDF(group_col, "length_class", f"{group_col}_bands")
        join_keys = [group_col, "length_class"]
        salt_by = ["doc_id", "text_hash"]
        df = lookup_join(
            df, group_bands, join_keys, "left", profile=keyed_df, salt_by=salt_by
        )

    def is_out_of_range(metric: str) -> Column:
        band = F.coalesce(
            f"language_bands.{metric}", f"script_bands.{metric}", _fixed_band(metric)
        )
        return ~F.col(metric).between(band.low, band.high)

    violations = {metric: is_out_of_range(metric) for metric in MIN_MARGINS}
    evaluated_df = df.select(
        *metrics.columns, concat_matching_names(violations).alias("outside")
    )
    return evaluated_df.withColumn("kept", F.expr("NOT base_failed AND outside = ''"))


def _assign_cells(metrics: DataFrame, rules: FertilityRules) -> DataFrame:
    """Assign a language and a script `CELL_KEY` to each distinct text that passes the base checks."""
    texts = metrics.filter("NOT base_failed").withColumn(
        "length_class", _length_class()
    )
    texts = texts.groupBy("text_hash", "lang", "script", "length_class", *MIN_MARGINS)
    texts = texts.agg(F.min(F.pmod(F.xxhash64("source"), SOURCE_SLOTS)).alias("slot"))
    peer_group = F.explode(F.array_compact(F.array(*_peer_groups())))
    members = materialize(texts, "texts").withColumn("peers", peer_group)

    large_cells = (
        members.groupBy(*CELL_KEY).count().filter(F.col("count") >= rules.min_peers)
    )
    members = lookup_join(
        members,
        materialize(large_cells, "large"),
        CELL_KEY,
        "left",
        salt_by=["text_hash"],
    )
    members = members.withColumn(
        "slot", F.when(F.isnull("count"), POOLED_SLOT).otherwise(F.col("slot"))
    )
    return members.select(
        *CELL_KEY, "text_hash", *(F.round(m, 2).alias(m) for m in MIN_MARGINS)
    )


def _compute_quartiles(df: DataFrame, *group_cols: str) -> DataFrame:
    quartiles = (
        F.percentile(metric, [0.25, 0.5, 0.75]).alias(metric) for metric in MIN_MARGINS
    )
    return df.groupBy(*group_cols).agg(F.count("*").alias("size"), *quartiles)


def _medians_and_margins(
    groups: pa.Table, metric: str, rules: FertilityRules
) -> tuple[np.ndarray, np.ndarray]:
    q1, median, q3 = np.array(groups[metric].to_pylist()).T
    spread = np.minimum(median - q1, q3 - median)
    margin_factor = 1 if "/" in groups["peers"][0].as_py() else SCRIPT_MARGIN_FACTOR
    return median, margin_factor * np.maximum(
        rules.spreads * spread, MIN_MARGINS[metric]
    )


def _drop_outlier_cells(cells: pa.Table, rules: FertilityRules) -> pa.Table:
    """Keep the cells of one language or script that are close to the consensus on every metric."""
    for metric in (*RATIOS, ENTROPY):
        if not len(cells):
            break
        sizes, slots, classes = (
            cells[key].to_numpy() for key in ("size", "slot", "length_class")
        )
        medians, margins = _medians_and_margins(cells, metric, rules)
        if metric == ENTROPY:
            expected = consensus.estimate_trend(
                medians, sizes, classes, rules.min_peers
            )
        else:
            expected = consensus.estimate_center(medians, sizes, slots, classes)
        margin = consensus.estimate_center(margins, sizes, slots, classes)
        cells = cells.filter(np.abs(medians - expected) <= TOLERATED_SHARE * margin)
    return cells.select(CELL_KEY)


def _fit_class_bands(groups: pa.Table, rules: FertilityRules) -> list[dict]:
    """Fit the bands of one language or script, returning a `BANDS_SCHEMA` row for every length class.

    Each of the `RATIOS` has one center for all lengths, entropy follows its trend, and each margin is
    the median of the nearest classes' margins. This keeps near-duplicates of a valid text from shifting
    or narrowing their class's band. If no class is large enough, the `RATIOS` use all lengths pooled.
    """
    by_length = groups.filter(groups["length_class"].to_numpy() != POOLED_SLOT)
    stats, metric_names = (
        (by_length, MIN_MARGINS) if len(by_length) else (groups, RATIOS)
    )
    sizes = stats["size"].to_numpy()
    classes = stats["length_class"].to_numpy()
    peer_group = stats["peers"][0].as_py()
    rows = [
        {"peers": peer_group, "length_class": k, "bands": {}}
        for k in range(N_LENGTH_CLASSES)
    ]
    for metric in metric_names:
        medians, margins = _medians_and_margins(stats, metric, rules)
        if metric == ENTROPY:
            centers = consensus.estimate_trend(medians, sizes, classes, rules.min_peers)
        else:
            centers = np.full(len(medians), np.median(medians))
        for length_class, row in enumerate(rows):
            neighbors = consensus.find_nearest_classes(classes, length_class)
            center = centers[neighbors[0]]
            margin = np.median(margins[neighbors])
            gain = (
                BITS_PER_CLASS * (length_class - classes[neighbors[0]])
                if metric == ENTROPY
                else 0
            )
            # The longest texts in a class can reach the entropy of the next class.
            next_center = centers[
                consensus.find_nearest_classes(classes, length_class + 1)[0]
            ]
            low = min(center, center + gain) - margin
            high = max(center, center + gain, next_center) + margin
            row["bands"][metric] = {"low": low, "high": high}
    return rows


def _fixed_band(metric: str) -> Column:
    if metric == ENTROPY:
        return _band_struct(MIN_ENTROPY, float("inf"))
    ratio_idx = RATIOS.index(metric)
    script_bands = (
        F.when(F.col("script").isin(*scripts), _band_struct(*limits[ratio_idx]))
        for scripts, limits in FIXED_LIMITS.items()
    )
    return F.coalesce(*script_bands, _band_struct(*DEFAULT_LIMITS[ratio_idx]))


def _band_struct(low: float, high: float) -> Column:
    return F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"))


def _peer_groups() -> list[Column]:
    return [F.concat("script", F.lit("/"), "lang"), F.col("script")]


def _length_class() -> Column:
    return F.floor(2 * F.log2(F.col("n_tokens") + 1))
