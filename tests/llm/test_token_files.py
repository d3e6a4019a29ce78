"""Token files round-trip token IDs exactly and preserve document order."""

from __future__ import annotations

import shutil
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    pack_token_ids,
    generate_text,
)
from tests.support import to_multiset
from vaultwright.llm import jobs
from vaultwright.llm.plane_format import (
    PlaneLayout,
    PlaneReader,
    PlaneWriter,
    to_planes,
)
from vaultwright.llm.ragged import Ragged
from vaultwright.llm.token_files import read_token_files, write_token_files
from vaultwright.session import settings


def serialize_token_ids(id_lists, layout):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for doc_id, ids in enumerate(id_lists):
        writer.add(
            np.array([doc_id]),
            Ragged.from_lists(pa.array([ids], pa.list_(pa.uint32()))),
        )
    writer.finish()
    return stream.getvalue().to_pybytes()


def test_to_planes_splits_ids_into_byte_or_bit_planes():
    assert to_planes(np.array([0x0102, 0x0304]), 8).tolist() == [
        [2, 4],
        [1, 3],
        [0, 0],
        [0, 0],
    ]
    assert to_planes(np.array([1, 2, 3]), 1)[:3].tolist() == [
        [0b10100000],
        [0b01100000],
        [0],
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
@given(
    id_lists=st.lists(st.lists(st.integers(0, 2**32 - 1))), chunk_ids=st.integers(1, 20)
)
def test_reader_supports_random_access_by_document(plane_bits, id_lists, chunk_ids):
    reader = PlaneReader(
        pa.BufferReader(
            serialize_token_ids(id_lists, PlaneLayout(plane_bits, chunk_ids))
        )
    )
    assert [
        reader.read(*reader.bounds[i : i + 2]).tolist() for i in reader.doc_ids
    ] == id_lists


def test_corruption_is_detected_and_other_chunks_stay_readable():
    # The file is corrupted on purpose.
    content = bytearray(
        serialize_token_ids([list(range(200))], PlaneLayout(chunk_ids=100))
    )
    content[40] ^= 1
    reader = PlaneReader(pa.BufferReader(content))
    assert reader.read(150, 152).tolist() == [150, 151]
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(content[:-1]))


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id, 30)) for doc_id in range(60, 0, -1)),
    ]
    folder = tmp_path / "with space"
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        layout = PlaneLayout(plane_bits=1, chunk_ids=99)
        write_token_files(
            documents(spark, rows), str(folder), layout=layout, shard_ids=200
        )
    shards = list(folder.glob("*.planes"))
    shutil.copy(shards[0], folder / "shard-of-a-lost-attempt.planes")
    assert len(shards) > 8

    actual = read_token_files(spark, str(folder)).orderBy("start").collect()
    expected = [
        (key, pack_token_ids([*reference_token_ids(text), 1]))
        for key, text in rows
        if key is not None
    ]
    assert to_multiset((row.doc_id, row.ids) for row in actual) == to_multiset(expected)
    assert [row.doc_id for row in actual] == sorted(key for key, _ in expected)
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_empty_corpus_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path))


def test_token_export_job_matches_reference_tokenizer(
    spark, sample_folder, sample_rows
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows):
        ids = [*reference_token_ids(text), 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert to_multiset(jobs.token_export(spark, sample_folder)) == to_multiset(expected)
