"""Tests for hash key generation with the DataFrame API and SQL functions."""

from __future__ import annotations

import hashlib
from datetime import date
from itertools import product

import pytest
from pyspark.errors import PySparkException

from tests.support import to_multiset, create_df, md5_key
from vaultwright.functions.hashing import (
    EMPTY_KEY_MESSAGE,
    create_hash_functions,
    hash_key,
)

KEY_VARIANTS = ["a|b", " A|B ", "a| b", "\ta|b", "a|b "]
TEXTS = [None, "", " ", "<null>", *KEY_VARIANTS, "Weiß", "ǆ 📦", "a^^"]


@pytest.fixture(scope="module")
def hashes(spark) -> dict[str | None, str]:
    df = create_df(spark, "text string", [(text,) for text in TEXTS])
    return dict(df.select("text", hash_key("text")).collect())


@pytest.fixture(scope="module")
def schema(spark) -> str:
    spark.sql("CREATE SCHEMA IF NOT EXISTS hashing")
    create_hash_functions(spark, "hashing")
    return "hashing"


def test_known_values(hashes):
    assert hashes[None] == "3a7ac8a2092fc743e423336f473c7dac"
    assert hashes[""] == "d41d8cd98f00b204e9800998ecf8427e"
    assert hashes["Weiß"] == hashlib.md5(b"WEISS").hexdigest()


@pytest.mark.parametrize("one, other", [("a|b", " A|B "), ("", " "), (None, "<null>")])
def test_hash_ignores_case_and_surrounding_spaces(hashes, one, other):
    assert hashes[one] == hashes[other]


@pytest.mark.parametrize("other", ["a| b", "\ta|b", "a|b\u00a0"])
def test_other_whitespace_changes_hash(hashes, other):
    assert hashes["a|b"] != hashes[other]


def test_dataframe_and_sql_hashes_match_python_reference(spark, schema):
    df = create_df(spark, "one string, other string", product(TEXTS, TEXTS))
    expected = to_multiset(
        (md5_key(first), md5_key(first, second))
        for first, second in product(TEXTS, TEXTS)
    )
    sql_hashes_df = df.selectExpr(
        f"{schema}.generate_hash_key(one)",
        f"{schema}.generate_composite_hash_key(array(one, other))",
    )
    assert to_multiset(df.select(hash_key("one"), hash_key("one", "other"))) == expected
    assert to_multiset(sql_hashes_df) == expected


def test_numbers_dates_and_nested_hashes_are_hashed_as_uppercase_strings(spark):
    df = create_df(
        spark, "id string, number bigint, day date", [("x", -12, date(2024, 2, 9))]
    )
    hash_input = f"{md5_key('x').upper()}^^-12^^2024-02-09"
    [[actual_hash]] = df.select(hash_key(hash_key("id"), "number", "day")).collect()
    assert actual_hash == hashlib.md5(hash_input.encode()).hexdigest()


def test_hash_key_without_columns_raises():
    with pytest.raises(ValueError, match=EMPTY_KEY_MESSAGE):
        hash_key()


@pytest.mark.parametrize("parts", ["array()", "NULL"])
def test_sql_composite_hash_rejects_empty_or_null_array(spark, schema, parts):
    with pytest.raises(PySparkException, match=EMPTY_KEY_MESSAGE):
        spark.sql(f"SELECT {schema}.generate_composite_hash_key({parts})").collect()
