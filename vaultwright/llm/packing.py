"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost. Pieces are placed longest
first, each into the best-scoring sequence that satisfies all three. The score is either the
weighted norm of the residual capacity or the weighted dot product of the piece's demand and the
used capacity (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultwright.llm.ragged import Ragged, lengths_to_bounds, concat_ranges
from vaultwright.llm.tasks import Columns, map_texts, ship_library
from vaultwright.llm.tokens import Encoder, resident, vocabulary_path
from vaultwright.operators.sizing import shuffle_partitions
from vaultwright.session import materialize, working_space

SEQUENCE_TOKENS = 2048
PIECES_PER_POOL = 8192


@dataclass(frozen=True)
class PackingRules:
    """Capacity limits and scoring settings for sequence packing.

    Attributes:
        tokens: maximum tokens per sequence.
        documents: maximum pieces per sequence.
        attention: maximum sum of squared piece lengths, as a fraction of `tokens` squared. A piece
            that exceeds this limit by itself is placed in its own sequence.
        weights: score weights for tokens, documents and attention. Tokens dominate because padding
            is what increases the sequence count.
        score: scoring heuristic, either "norm" or "dot".
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    score: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if self.capacities.min() < 1 or self.score not in ("norm", "dot"):
            raise ValueError(
                f"capacities must be positive and the score norm or dot: {self}"
            )

    @property
    def capacities(self) -> np.ndarray:
        """The token, document and attention capacities of an empty sequence."""
        return np.floor([self.tokens, self.documents, self.attention * self.tokens**2])


def tokenize_into_pieces(
    documents: DataFrame,
    vocabulary: str = "word_bpe_49k.json",
    eos_id: int = 0,
    max_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_id`, and split only if it exceeds `max_tokens`.

    A null or empty text produces one piece containing only `eos_id`. Each row produces its own
    pieces, including duplicates and rows with a null id. Other columns are ignored.

    Returns:
        `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`
        (little-endian uint32 values).
    """
    path = vocabulary_path(vocabulary)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids = resident(Encoder, path).encode(batch["text"], eos_id)
        piece_counts = -(-ids.lengths // max_tokens)
        row_indices = np.repeat(np.arange(len(ids)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            ids.lengths[row_indices] - piece_indices * max_tokens, max_tokens
        )
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": Ragged(
                ids.values.astype("<u4", copy=False), lengths_to_bounds(lengths)
            ).to_bytes(),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(documents.select("doc_id", "text"), tokenize_batch, schema)


def pack_pieces(pieces: DataFrame, rules: PackingRules = PackingRules()) -> DataFrame:
    """Assign a `sequence_id` and an `offset` within it to each (`doc_id`, `piece`, `length`) row.

    Pieces are hash-partitioned into pools of about `PIECES_PER_POOL`, each representative of the
    overall length distribution, and pools are packed independently. Ties in length are broken by
    `doc_id` and `piece`. Other columns are preserved; existing assignments are overwritten.
    """
    spark = pieces.sparkSession
    ship_library(spark)
    pieces = pieces.drop("sequence_id", "offset")
    # The row id spreads duplicates across pools; materializing it keeps pools stable on task retry.
    indexed = pieces.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("n")
    )
    with working_space(spark):
        indexed = materialize(indexed, "pieces", keep=True)
    n_pools = math.ceil(indexed.count() / PIECES_PER_POOL) or 1
    pooled = indexed.select("row", F.pmod(F.xxhash64("n"), n_pools).alias("pool"))

    def pack_pool(pool: pa.Table) -> pa.Table:
        rows = pool["row"].combine_chunks()
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        rows = pa.RecordBatch.from_struct_array(rows).sort_by(sort_keys)
        sequence_indices, offsets = pack_best_fit(rows["length"].to_numpy(), rules)
        sequence_ids = sequence_indices * n_pools + pool["pool"][0].as_py()
        names = [*rows.column_names, "sequence_id", "offset"]
        return pa.table([*rows.columns, sequence_ids, offsets], names)

    schema = StructType([*indexed.select("row.*").schema])
    schema.add("sequence_id", "long").add("offset", "long")
    repartitioned = pooled.repartition(shuffle_partitions(spark), "pool")
    return repartitioned.groupBy("pool").applyInArrow(pack_pool, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence. Requires the `ids` column.

    Returns:
        `sequence_id`, the ordered `doc_ids` and `lengths` of its pieces, and the concatenated `ids`.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


def pack_best_fit(
    lengths: np.ndarray, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each piece's zero-based sequence index and offset."""
    if lengths.max(initial=0) > rules.tokens:
        raise ValueError(
            f"a piece of {lengths.max()} tokens fits no sequence of {rules.tokens}"
        )
    capacities = rules.capacities[:, None]
    weights = np.array(rules.weights) / rules.capacities**2
    demands = np.stack([lengths, np.ones(len(lengths)), lengths**2], axis=1)[:, :, None]
    residuals = np.tile(capacities, len(lengths))
    sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for piece, demand in enumerate(demands):
        candidates = np.flatnonzero((residuals[:, :n_sequences] >= demand).all(axis=0))
        if len(candidates):
            remaining = residuals[:, candidates] - demand
            # Maximizing the dot product with used capacity minimizes it with remaining capacity.
            scores = weights @ (
                remaining * (remaining if rules.score == "norm" else demand)
            )
            selected = candidates[np.argmin(scores)]
        else:
            selected = n_sequences
            n_sequences = n_sequences + 1
        sequence_indices[piece], offsets[piece] = (
            selected,
            rules.tokens - residuals[0, selected],
        )
        residuals[:, selected] -= demand[:, 0]
    return sequence_indices, offsets
