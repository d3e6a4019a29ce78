"""Write a corpus as binary token ID files and read it back.

A directory holds shard files in `plane_format` and a Parquet `manifest` that lists them in order.
Each task attempt writes to unique file names, and only files in the manifest are read. A lost
executor or a speculative task can therefore leave an orphan file, but cannot corrupt the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vaultwright.functions.columns import array_literal
from vaultwright.llm.documents import text_hash
from vaultwright.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from vaultwright.llm.ragged import Ragged, is_run_start
from vaultwright.llm.tasks import arrow_schema, split_batches, ship_library
from vaultwright.llm.tokens import Encoder, resident, vocabulary_path
from vaultwright.operators.sizing import shuffle_partitions
from vaultwright.session import materialize, working_space
from vaultwright.sources.files import Folder

IDS_PER_SHARD = 64 * 1024 * 1024
IDS_PER_BATCH = 1024 * 1024
MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, start long, n_tokens long"
)
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    documents: DataFrame,
    target: str,
    vocabulary: str = "word_bpe_49k.json",
    eos_token_id: int = 1,
    layout: PlaneLayout = PlaneLayout(),
    shard_ids: int = IDS_PER_SHARD,
) -> None:
    """Write the token IDs of each untruncated `text` plus `eos_token_id`, by ascending `doc_id`.

    A null or empty text produces only the EOS token. Rows with a duplicate `doc_id` are all
    written, ordered by text hash. Rows with a null `doc_id` cannot be ordered and are dropped.
    Empty input produces an empty manifest. Other columns are ignored.

    Args:
        documents: rows with `doc_id` and `text`.
        target: a directory with no existing corpus, on a shared file system that Arrow can open.
        vocabulary: a tokenizer file for the `tokenizers` library.
        eos_token_id: the token ID appended to each document.
        layout: planes, chunk size and compression level.
        shard_ids: the token count after which a task rolls over to a new shard file.
    """
    spark = documents.sparkSession
    ship_library(spark)
    folder = Folder(spark, target)
    if folder.exists("manifest"):
        raise FileExistsError(f"{target} already holds a corpus")
    uri = folder.uri()
    path = vocabulary_path(vocabulary)
    schema = arrow_schema(MANIFEST_SCHEMA)

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        batches, token_offset = split_batches(batches), 0
        for first_batch in batches:
            file_name = f"shard-{first_batch['doc_id'][0].as_py():020}-{uuid.uuid4().hex}.planes"
            with fs.open_output_stream(f"{root}/{file_name}") as stream:
                writer = PlaneWriter(stream, layout)
                for batch in chain([first_batch], batches):
                    ids = resident(Encoder, path).encode(batch["text"], eos_token_id)
                    writer.add(batch["doc_id"].to_numpy(), ids)
                    if writer.n_ids >= shard_ids:
                        break
                writer.finish()
            entry = (
                file_name,
                writer.doc_ids[0],
                writer.doc_ids[-1],
                token_offset,
                writer.n_ids,
            )
            yield pa.record_batch([[value] for value in entry], schema=schema)
            token_offset += writer.n_ids

    hashed_df = documents.select("doc_id", text_hash(), "text").filter(
        F.isnotnull("doc_id")
    )
    sorted_df = hashed_df.repartitionByRange(
        shuffle_partitions(spark), "doc_id", "text_hash"
    )
    sorted_df = sorted_df.sortWithinPartitions("doc_id", "text_hash")
    with working_space(spark):
        shards_df = sorted_df.mapInArrow(write_shards, MANIFEST_SCHEMA)
        shards_df = shards_df.withColumn("task", F.spark_partition_id())
        _with_global_offsets(materialize(shards_df, "shards")).write.parquet(
            f"{target}/manifest"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents written by `write_token_files`.

    Returns:
        `doc_id`, `start` (the token offset in the corpus), `n_tokens` and `ids` (little-endian
        unsigned 32-bit integers).
    """
    ship_library(spark)
    uri = Folder(spark, folder).uri()
    schema = arrow_schema(DOCUMENTS_SCHEMA)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{shard['file']}") as file:
                reader = PlaneReader(file)
                batch_starts = np.flatnonzero(
                    is_run_start(reader.bounds[:-1] // IDS_PER_BATCH)
                )
                for start, end in pairwise([*batch_starts, len(reader.doc_ids)]):
                    bounds = reader.bounds[start : end + 1]
                    ids = Ragged(reader.read(bounds[0], bounds[-1]), bounds - bounds[0])
                    doc_offsets = shard["start"] + bounds[:-1]
                    columns = [
                        reader.doc_ids[start:end],
                        doc_offsets,
                        ids.lengths,
                        ids.to_bytes(),
                    ]
                    yield pa.record_batch(columns, schema.names).cast(schema)

    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    shards_df = manifest_df.repartition(shuffle_partitions(spark), "file")
    return shards_df.mapInArrow(read_shards, DOCUMENTS_SCHEMA)


def _with_global_offsets(shards_df: DataFrame) -> DataFrame:
    """Convert task-local token offsets to global offsets. Collects one total per task."""
    totals = dict(shards_df.groupBy("task").sum("n_tokens").collect())
    preceding_totals = (totals.get(task, 0) for task in range(max(totals, default=0)))
    task_offsets = array_literal(accumulate(preceding_totals, initial=0), LongType())
    return shards_df.withColumn(
        "start", F.get(task_offsets, "task") + F.col("start")
    ).drop("task")
