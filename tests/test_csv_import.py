"""Tests for CSV import using hand-written files. All records, valid or malformed, are synthetic."""

from __future__ import annotations

import gzip
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import to_multiset
from vaultwright.loads.jobs import feed_csv_to_category_sales, feed_vault_initial_load
from vaultwright.sources.csv_import import EXTRACT_HEADER, ORDER_FILE_HEADER
from vaultwright.sources.jobs import import_deliveries, import_extract
from vaultwright.sources.staging import ORDER_FILE_SCHEMA, read_extract

HEADER = ",".join(EXTRACT_HEADER)
EXTRACT_RECORD = (
    "Same Day,Consumer,US,{city},Ohio,0123,East,Furniture,Chairs,1.50,2,0,n/a"
)
ORDER_RECORD = "{},SO-1,2024-01-02,,Same Day,CU-1,Ada,Consumer,US,Ash,Ohio,0123,East,PR-1,F,C,S,1,2,0,1"

# Maps each raw CSV city field to its expected parsed value.
CITY_PARSING_CASES = {
    "": None,
    '""': "",
    "  Ash\t": "  Ash\t",
    '"Ash, ""Old"" Town"': 'Ash, "Old" Town',
    '"two\nlines"': "two\nlines",
    '"carriage\rreturn"': "carriage\rreturn",
    "back\\slash\\": "back\\slash\\",
    "Žďár 📦": "Žďár 📦",
    "null": "null",
}


def write(path: Path, *lines: str, line_end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path.parent)


def write_order_file(
    inbox: Path, source: str, load_date: str, *row_ids: object
) -> None:
    path = inbox / f"record_source={source}" / f"load_date={load_date}" / "orders.csv"
    write(path, ",".join(ORDER_FILE_SCHEMA.names), *map(ORDER_RECORD.format, row_ids))


def test_import_preserves_text_and_casts_only_postal_code(spark, tmp_path):
    records = [EXTRACT_RECORD.format(city=city) for city in CITY_PARSING_CASES]
    write(tmp_path / "one.csv", HEADER, *records)
    write(tmp_path / "header_only.csv", HEADER)
    folder = write(tmp_path / "two.csv", HEADER, *records)
    location = ("Ohio", 123, "East")
    sale = ("Furniture", "Chairs", "1.50", "2", "0", "n/a")
    expected = [
        ("Same Day", "Consumer", "US", city, *location, *sale)
        for city in CITY_PARSING_CASES.values()
    ]
    assert to_multiset(import_extract(spark, folder)) == to_multiset(expected * 2)


def test_reads_csv_with_bom_and_crlf(spark, tmp_path):
    record = EXTRACT_RECORD.format(city="Ash")
    folder = write(
        tmp_path / "export.csv", "\ufeff" + HEADER, record, record, line_end="\r\n"
    )
    assert to_multiset(
        import_extract(spark, folder).select("city", "profit")
    ) == to_multiset([("Ash", "n/a")] * 2)


@pytest.mark.parametrize(
    "header, record",
    [
        (HEADER.replace("City,State", "State,City"), EXTRACT_RECORD),
        (EXTRACT_RECORD, EXTRACT_RECORD),
        (HEADER, EXTRACT_RECORD + ",surplus"),
        (HEADER, EXTRACT_RECORD.removesuffix(",n/a")),
        (HEADER, EXTRACT_RECORD.replace("0123", "K1A")),
        (HEADER, EXTRACT_RECORD.format(city='"stray"quote"')),
    ],
    ids=[
        "wrong header",
        "no header",
        "long record",
        "short record",
        "bad number",
        "bad quotes",
    ],
)
def test_malformed_file_fails_and_leaves_target_unchanged(
    spark, tmp_path, target, header, record
):
    import_extract(
        spark,
        write(tmp_path / "good/a.csv", HEADER, EXTRACT_RECORD, EXTRACT_RECORD),
        target.root,
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        import_extract(
            spark, write(tmp_path / "bad/a.csv", header, record), target.root
        )
    assert read_extract(spark, target.root).count() == 2


def test_adds_load_metadata_from_partition_path(spark, tmp_path):
    write_order_file(tmp_path, "007", "2024-03-10 02%3A30%3A00", 1, 1)
    columns = (
        "row_id",
        "order_date",
        "ship_date",
        "postal_code",
        "load_date",
        "record_source",
    )
    expected = (1, date(2024, 1, 2), None, "0123", datetime(2024, 3, 10, 2, 30), "007")
    assert to_multiset(
        import_deliveries(spark, str(tmp_path)).select(*columns)
    ) == to_multiset([expected] * 2)


def test_skips_already_imported_deliveries(spark, tmp_path, target):
    inbox = tmp_path / "inbox"
    write_order_file(inbox, "shop", "2024-01-08", 1, 2)
    import_deliveries(spark, str(inbox), target.root)
    write_order_file(inbox, "shop", "2024-01-08", "no longer readable")
    write_order_file(inbox, "shop", "2024-01-15", 2)
    write_order_file(inbox, "edi", "2024-01-08", 3)
    for _ in range(2):
        staged_df = import_deliveries(spark, str(inbox), target.root)
        assert sorted(row.row_id for row in staged_df.collect()) == [1, 2, 2, 3]


def test_delivery_with_invalid_load_date_fails(spark, tmp_path):
    write_order_file(tmp_path, "shop", "yesterday", 1)
    with pytest.raises(Exception, match="no valid load_date"):
        import_deliveries(spark, str(tmp_path))


def test_imported_deliveries_can_be_loaded(spark, tmp_path, target):
    write_order_file(tmp_path / "inbox", "shop", "2024-01-08", 1, 2)
    import_deliveries(spark, str(tmp_path / "inbox"), target.root)
    counts = dict(
        feed_vault_initial_load(spark, target.root).drop("open_rows").collect()
    )
    assert (counts["hub_order"], counts["sat_order_product"]) == (1, 2)


def test_reads_both_header_formats_and_uses_latest_mtime_as_arrival_time(
    spark, tmp_path
):
    write_order_file(tmp_path, "shop", "2024-01-08", 1)
    for row_id in (2, 3):
        path = tmp_path / f"record_source=edi/load_date=2024-01-08/{row_id}.csv"
        write(path, ",".join(ORDER_FILE_HEADER), ORDER_RECORD.format(row_id))
        os.utime(path, (0, 86_400 * row_id))
    staged_df = import_deliveries(spark, str(tmp_path))
    arrival_times = dict(staged_df.select("row_id", "arrived_at").collect())
    assert (
        arrival_times[2] == arrival_times[3] == datetime(1970, 1, 4) < arrival_times[1]
    )


def test_delivery_with_invalid_header_fails(spark, tmp_path):
    header = ",".join(ORDER_FILE_HEADER).replace("Sales,Quantity", "Quantity,Sales")
    write(
        tmp_path / "record_source=edi/load_date=2024-01-08/a.csv",
        header,
        ORDER_RECORD.format(1),
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        import_deliveries(spark, str(tmp_path))


def test_report_includes_on_time_and_late_arriving_deliveries(spark, tmp_path, target):
    def load_and_report(
        load_date: str, arrived_at: str, *line_items: tuple
    ) -> list[tuple]:
        template = "{},SO-1,,,Same Day,CU-1,Ada,Consumer,US,Ash,Ohio,1,East,{},{},{},Name,{},2,0,1"
        folder = (
            tmp_path
            / f"inbox/record_source=shop/load_date={load_date}/arrived_at={arrived_at}"
        )
        records = [template.format(*line_item) for line_item in line_items]
        write(folder / "orders.csv", ",".join(ORDER_FILE_HEADER), *records)
        report_df = feed_csv_to_category_sales(
            spark, str(tmp_path / "inbox"), target.root
        )
        return list(map(tuple, report_df.collect()))

    on_time_items = [
        (1, "PR-1", " furniture", "Chairs", "10.005"),
        (2, "PR-1", "Toys", "Kites", "99"),
    ]
    assert load_and_report("2024-02-05", "2024-02-05", *on_time_items) == [
        ("FURNITURE", "CHAIRS", Decimal("10.01"), 1, 2)
    ]
    late_items = [
        (1, "PR-1", "Furniture", "Tables", "500"),
        (3, "PR-1", "Furniture", "Tables", "5"),
        (4, "PR-2", "Technology", "", "7"),
        (5, "P" * 101, "Technology", "", "7"),
    ]
    expected_totals = [
        ("FURNITURE", "CHAIRS", Decimal("15.01"), 2, 4),
        ("TECHNOLOGY", "<NULL>", 7, 1, 2),
    ]
    assert load_and_report("2024-01-08", "2024-03-01", *late_items) == expected_totals
    quarantine_df = target.read("faulty_order_feed").select("row_id", "faults")
    assert to_multiset(quarantine_df) == to_multiset(
        [(2, "unknown_value"), (5, "long_key")]
    )
    late_version = target.read("sat_product").filter("sub_category = 'Tables'").first()
    assert late_version[1:3] == (datetime(2024, 1, 8), datetime(2024, 2, 5))


def test_detects_header_format_in_gzipped_delivery(spark, tmp_path):
    for row_id, header in enumerate(
        [ORDER_FILE_SCHEMA.names, ORDER_FILE_HEADER], start=1
    ):
        folder = tmp_path / f"record_source=shop/load_date=2024-01-0{row_id}"
        folder.mkdir(parents=True)
        text = f"{','.join(header)}\n{ORDER_RECORD.format(row_id)}\n"
        (folder / "orders.csv.gz").write_bytes(gzip.compress(text.encode()))
    assert to_multiset(
        import_deliveries(spark, str(tmp_path)).select("row_id")
    ) == to_multiset([(1,), (2,)])
