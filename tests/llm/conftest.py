"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from tests.llm.corpus import Rows

settings.register_profile("repeatable", deadline=None, database=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def sample_rows(sample_folder: str) -> Rows:
    """Return the sample documents as (doc_id, text) tuples."""
    table = pq.read_table(
        f"{sample_folder}/documents.parquet", columns=["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))
