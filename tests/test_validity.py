"""Tests for point-in-time joins against a brute-force search of all versions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support import to_multiset, create_df
from vaultwright.operators.validity import MAX_PACKED_VERSIONS, Histories

VERSION_COLUMNS = "key string, load_date timestamp_ntz, load_end_date timestamp_ntz"
HISTORY_LENGTHS = {
    "long": 2 * MAX_PACKED_VERSIONS,
    "medium": 12,
    "single": 1,
    "without": 0,
}

# Cover consecutive microseconds, hours across a daylight saving gap, and the min and max dates.
START = datetime(2022, 3, 12)
LOOKUP_TIMESTAMPS = [
    datetime(1, 1, 1),
    *[
        START + timedelta(hours=hour, microseconds=micros)
        for hour in range(150)
        for micros in range(4)
    ],
    datetime(9999, 12, 31),
]


def generate_versions(seed: int) -> list[tuple]:
    """Generate versions with mostly short intervals, plus some open, long, empty or reversed ones."""
    rng, versions = random.Random(seed), []
    for key, length in HISTORY_LENGTHS.items():
        for start_index in rng.sample(range(len(LOOKUP_TIMESTAMPS) - 3), length):
            end_dates = [
                LOOKUP_TIMESTAMPS[start_index + rng.randint(0, 3)],
                rng.choice(LOOKUP_TIMESTAMPS),
                None,
            ]
            versions.append(
                (
                    key,
                    LOOKUP_TIMESTAMPS[start_index],
                    *rng.choices(end_dates, [30, 2, 1]),
                )
            )
    return versions + rng.sample(versions, 20)


def find_latest_valid_load_date(
    versions: list[tuple], key: str, as_of: datetime | None
) -> datetime | None:
    if as_of is None:
        return None
    intervals = [
        (start, end) for version_key, start, end in versions if version_key == key
    ]
    valid_load_dates = [
        start for start, end in intervals if start <= as_of < (end or datetime.max)
    ]
    return max(valid_load_dates, default=None)


def test_each_fact_joins_to_latest_valid_version(spark, either_plan):
    versions_a = generate_versions(1)
    versions_b = generate_versions(2)
    facts = [
        (key, as_of)
        for key in HISTORY_LENGTHS
        for as_of in [*LOOKUP_TIMESTAMPS, START, None]
    ]
    histories = Histories(
        "key",
        {
            "one": create_df(spark, VERSION_COLUMNS, versions_a),
            "other": create_df(spark, VERSION_COLUMNS, versions_b),
        },
    )
    joined_df = histories.attach(
        create_df(spark, "key string, at timestamp_ntz", facts)
    )
    result_df = histories.pick(joined_df, "at")
    assert to_multiset(
        result_df.select("key", "at", "one.load_date", "other.load_date")
    ) == to_multiset(
        (
            *fact,
            find_latest_valid_load_date(versions_a, *fact),
            find_latest_valid_load_date(versions_b, *fact),
        )
        for fact in facts
    )


def test_attach_deduplicates_versions(spark):
    duplicates_df = create_df(
        spark, VERSION_COLUMNS, [("key", START, None)] * 2 * MAX_PACKED_VERSIONS
    )
    facts_df = create_df(spark, "key string", [("key",)])
    [joined_row] = (
        Histories("key", {"history": duplicates_df}).attach(facts_df).collect()
    )
    assert joined_row.history == [(START, None)]


def test_long_history_of_empty_intervals_yields_no_match(spark, large_plans):
    empty_intervals_df = create_df(
        spark, VERSION_COLUMNS, [("key", ts, ts) for ts in LOOKUP_TIMESTAMPS[:9]]
    )
    histories = Histories("key", {"version": empty_intervals_df})
    facts_df = create_df(spark, "key string, at timestamp_ntz", [("key", START)])
    assert to_multiset(histories.pick(histories.attach(facts_df), "at")) == to_multiset(
        [("key", START, None)]
    )
