"""Tests for parsing measures from strings. The malformed values are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support import create_df
from vaultwright.sources.staging import measure

MALFORMED = [
    "",
    " ",
    ".",
    "-",
    "5.",
    "1e3",
    "4,5",
    "$4.5",
    "20%",
    "n/a",
    "\t1",
    "1\n",
    "1 2",
    "١",
]

PARSING_CASES = {
    "sales": {
        " 12.5 ": Decimal("12.50"),
        "+.5": Decimal("0.50"),
        "1.005": Decimal("1.01"),
        "-2.675": Decimal("-2.68"),
        "0.004" + "9" * 50: Decimal("0.00"),
        "0" * 50 + "7": Decimal("7.00"),
        "9999999999999.994": Decimal("9999999999999.99"),
        "9999999999999.995": None,
        "9" * 60: None,
    },
    "quantity": {
        "+3": 3,
        " 007 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "3.0": None,
    },
    "discount": {"0.00005": Decimal("0.0001"), "-0.00004": Decimal(0), "9.99995": None},
}


@pytest.mark.parametrize("name", PARSING_CASES)
def test_parsing_rounds_to_measure_type_or_returns_null(spark, name):
    expected = {**PARSING_CASES[name], **dict.fromkeys([*MALFORMED, None])}
    raw_df = create_df(spark, f"{name} string", [(text,) for text in expected])
    assert dict(raw_df.select(name, measure(name)).collect()) == expected
