"""Small test tables with deliberate data quality issues. All names, IDs and values are synthetic.

Values are sampled from short lists so that spelling variants, timestamp ties and overlapping
validity periods are common.
"""

from __future__ import annotations

import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import md5_key
from vaultwright.plans import retail
from vaultwright.plans.model import Satellite
from vaultwright.sources.staging import EXTRACT_SCHEMA, FEED_SCHEMA, MEASURE_TYPES

Rows = list[dict]

SCHEMAS = {
    "sales_extract": EXTRACT_SCHEMA,
    "order_feed": FEED_SCHEMA,
    **{table.name: table.schema for table in retail.TABLES},
}

# Includes the default report timestamps, the start of a month and a daylight saving gap.
TIMESTAMPS = [
    datetime(2021, 1, 4, 2),
    datetime(2021, 3, 1),
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 3, 13, 3, 15),
    datetime(2022, 12, 5, 2),
    datetime(2023, 7, 3, 2),
    datetime(2023, 7, 3, 2, 0, 0, 1),
    datetime(2023, 12, 31, 23, 59),
    datetime(2024, 3, 9, 12),
    datetime(2024, 6, 30),
    datetime(2024, 9, 2, 5, 30),
]
DELAYS = [
    timedelta(hours=1),
    timedelta(1),
    timedelta(1, microseconds=1),
    timedelta(900),
]
DATES = [
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 2, 28),
    date(2023, 4, 9),
    None,
]

IDS = {
    "customer_id": [f"CU-{n:09}" for n in range(12)]
    + ["cu-000000001", " CU-000000002 "],
    "product_id": [f"PR-{n:09}" for n in range(14)]
    + ["pr-000000000", "PR-000000001\t"],
    "order_id": [f"SO-{n:09}" for n in range(25)] + ["so-000000000 "],
}
EDGE_CASE_IDS = [None, "", " ", "<null>"]
OVERFLOW_AMOUNT = "9999999999999.995"
TEXTS = {
    "ship_mode": [
        "First Class",
        "first class ",
        "Same Day",
        "Drone",
        "Same Day|Ash",
        None,
    ],
    "customer_name": [
        "Ada Weiß",
        "ADA WEISS",
        'Bo "B", Jr\n',
        "Cy^^Dee",
        "Éva 📦",
        "",
        None,
    ],
    "segment": ["Consumer", " consumer", "Corporate", "Home\tOffice", "", None],
    "country": ["United States", "UNITED STATES", "United States", None],
    "city": ["Ash", "ash ", "Ash|Oak", "Oak\u00a0", "L" * 120, None],
    "state": ["Ohio", "Oak|Ohio", "Utah", None],
    "postal_code": ["01234", "1234", " 1234", "77001", "77002", "77003", "", None],
    "region": ["West", "west", "East", "<NULL>", None],
    "category": ["Furniture", "FURNITURE", "Furniture|Chairs", "Technology ", "", None],
    "sub_category": ["Chairs", "chairs ", "Chairs|Chairs", "Phones", "", None],
    "product_name": ["Stool", "STOOL ", "Lamp\\", "N" * 600, None],
    "sales": [
        "1",
        "11",
        " 1 ",
        "1.005",
        "-2.675",
        ".5",
        "5.",
        "1e3",
        "$4.5",
        OVERFLOW_AMOUNT,
        None,
    ],
    "quantity": ["1", "11", "+3", "-2147483648", "2147483648", "3.0", "2\n", "", None],
    "discount": ["0", "0.2", "1.00004", "1.00005", "-0.00004", "9.99995", "20%", None],
    "profit": ["0.5", "-0.005", "9999999999999.99", "4,5", "n/a", "N/A", "\t1", None],
}
NUMBERS = {
    "sales": [Decimal(text) for text in ("0", "10.00", "19.99", "250.10", "-5.00")]
    + [None],
    "quantity": [1, 2, 2**31 - 1, -(2**31), None],
    "discount": [Decimal(text) for text in ("0", "0.2", "0.45", "0.8")] + [None],
    "profit": [Decimal(text) for text in ("0", "3.10", "-7.25", "48.00")] + [None],
}


def generate_tables(seed: int) -> dict[str, Rows]:
    """Generate all staging and vault tables. Rows sharing a primary key are exact duplicates."""
    rng = random.Random(seed)
    feed = _generate_feed(rng)
    tables = {"sales_extract": _generate_extract(rng), "order_feed": feed}
    for hub in retail.HUBS:
        tables[hub.name] = _generate_hub(rng, hub.key, hub.business_key.name)
    tables.update(_generate_links(rng, feed))
    for satellite in retail.SATELLITES:
        tables[satellite.name] = _generate_satellite(
            rng, satellite, tables[satellite.parent.name]
        )
    for table in retail.HUBS + retail.LINKS:
        first, *others = tables[table.name]
        tables[table.name] = [first, *(row for row in others if rng.random() < 0.9)]
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 8) + [rng.choice(rows)] * 5
        rng.shuffle(rows)
    return tables


def write_table(path: Path, table: str, rows: Rows) -> None:
    """Write rows to Parquet using the table's schema, filling missing columns with null."""
    schema = to_arrow_schema(SCHEMAS[table].toNullable())
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_data_folder(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write one Parquet file per table. Tables missing from `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def _sample_values(rng: random.Random, choices: Mapping[str, list], columns) -> dict:
    return {name: rng.choice(choices[name]) for name in columns if name in choices}


def _generate_load_metadata(rng: random.Random) -> dict:
    load_date = rng.choice(TIMESTAMPS[:8])
    return {
        "load_date": load_date,
        "record_source": rng.choice(["web_shop", "edi", None]),
    }


def _generate_extract(rng: random.Random) -> Rows:
    postal_codes = [9, 1234, 77001, None]
    return [
        {
            **_sample_values(rng, TEXTS, EXTRACT_SCHEMA.names),
            "postal_code": rng.choice(postal_codes),
        }
        for _ in range(400)
    ]


def _generate_feed(rng: random.Random) -> Rows:
    choices = {
        **TEXTS,
        **{name: ids + EDGE_CASE_IDS for name, ids in IDS.items()},
        "order_date": DATES,
        "ship_date": DATES,
        "record_source": ["shop", "Shop", "edi"],
    }
    rows = []
    for row_id in [-(2**63), *range(150), 2**63 - 1]:
        row = {"row_id": row_id, **_sample_values(rng, choices, choices)}
        for load_date in rng.sample(TIMESTAMPS[4:], rng.randint(1, 4)):
            row = {**row, **_sample_values(rng, choices, rng.sample(list(choices), 3))}
            rows.append(
                {
                    **row,
                    "load_date": load_date,
                    "arrived_at": load_date + rng.choice(DELAYS),
                }
            )
    return rows


def _generate_hub(rng: random.Random, key_column: str, business_key: str) -> Rows:
    ids = IDS[business_key]
    ids_by_hash = {md5_key(value): value for value in [*ids[: len(ids) * 3 // 4], None]}
    ids_by_hash.update(
        {md5_key("wrong", value): value for value in (ids[0], ids[1].lower())}
    )
    return [
        {key_column: hash_key, business_key: value, **_generate_load_metadata(rng)}
        for hash_key, value in ids_by_hash.items()
    ]


def _generate_links(rng: random.Random, feed: Rows) -> dict[str, Rows]:
    customer_links, product_links = {}, {}
    for row in rng.sample(feed, len(feed) // 2):
        customer_key, product_key, order_key = (md5_key(row[name]) for name in IDS)
        hub_keys = {
            "hub_order_id": order_key,
            "hub_customer_id": customer_key,
            "hub_product_id": product_key,
        }
        if rng.random() < 0.3:
            valid_and_swapped_keys = [
                md5_key(order_key, customer_key),
                md5_key(customer_key, order_key),
            ]
            for key in valid_and_swapped_keys[: rng.choice([1, 1, 2])]:
                customer_links[key] = {
                    "link_order_customer_id": key,
                    **hub_keys,
                    **_generate_load_metadata(rng),
                }
        key = md5_key(order_key, product_key, row["row_id"])
        product_links[key] = {
            "link_order_product_id": key,
            "row_id": row["row_id"] if rng.random() < 0.9 else None,
            "sent_diff": md5_key(*(row[measure] for measure in MEASURE_TYPES)),
            **hub_keys,
            **_generate_load_metadata(rng),
        }
    return {
        "link_order_customer": list(customer_links.values()),
        "link_order_product": list(product_links.values()),
    }


def _generate_satellite(
    rng: random.Random, satellite: Satellite, parents: Rows
) -> Rows:
    """Generate satellite rows. The first parent (the lookup default) gets several open versions."""
    choices = NUMBERS if satellite is retail.SAT_ORDER_PRODUCT else TEXTS
    rows = []
    for parent in parents:
        num_versions = (
            3 if parent is parents[0] else rng.choice([0, 1, 1, 2, 3, 3, 5, 6])
        )
        start_dates = sorted(rng.sample(TIMESTAMPS[:8], num_versions))
        values = None
        for start, next_start in zip(start_dates, [*start_dates[1:], None]):
            if values is None or rng.random() < 0.6:
                values = _sample_values(rng, choices, satellite.attribute_names)
                hash_diff = md5_key(*values.values())
                values["hash_diff"] = rng.choice(
                    [hash_diff, hash_diff, parent.get("sent_diff", md5_key(hash_diff))]
                )
            end_choices = [next_start, next_start, None, rng.choice(TIMESTAMPS)]
            end = None if parent is parents[0] else rng.choice(end_choices)
            metadata = {
                **_generate_load_metadata(rng),
                "load_date": start,
                "load_end_date": end,
            }
            rows.append({satellite.key: parent[satellite.key], **values, **metadata})
    return rows
