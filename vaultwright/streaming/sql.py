"""DuckDB reference queries for each streaming job's output after processing the whole feed."""

from __future__ import annotations

from vaultwright.duckdb_sql import (
    ALL_TOTALS,
    ATTRIBUTES,
    KEYED_FEED,
    LATEST_FEED_ROWS,
    fold,
    number,
    token,
)
from vaultwright.loads.sql import HUB_MERGE, VERSION_COLUMNS, merged_history


def _latest_value_sql(column: str, key: str) -> str:
    window_spec = f"(PARTITION BY {key} ORDER BY load_date DESC, row_id DESC)"
    return f"first_value({token(column)}) OVER {window_spec} AS {column}"


STREAM_VAULT_LOAD = f"""
    SELECT DISTINCT * FROM (
        SELECT hub_order_id, hub_customer_id, {_latest_value_sql("ship_mode", "hub_order_id")},
            {_latest_value_sql("customer_name", "hub_customer_id")}, {_latest_value_sql("segment", "hub_customer_id")}
        FROM {KEYED_FEED}
    )
    WHERE hub_order_id IS NOT NULL AND hub_customer_id IS NOT NULL
"""

STREAM_CUSTOMER_HISTORY = f"""
    SELECT {VERSION_COLUMNS} FROM {merged_history("hub_customer_id", ATTRIBUTES["sat_customer"])}
"""

# The load metadata assumes the feed arrives in a single batch; the keys do not depend on batching.
STREAM_NEW_HUB_KEYS = f"""
    SELECT * REPLACE ({fold("business_key")} AS business_key) FROM ({HUB_MERGE})
"""

STREAM_CATEGORY_SALES = f"""
    SELECT category, sub_category, count(*) AS positions, {ALL_TOTALS}
    FROM (
        SELECT {fold("category")} AS category, {fold("sub_category")} AS sub_category,
            {", ".join(f"{number(name)} AS {name}" for name in ("sales", "profit", "quantity"))}
        FROM {LATEST_FEED_ROWS}
    )
    GROUP BY ALL
"""

STREAM_DELIVERY_MONITOR = """
    SELECT record_source, CAST(arrived_at AS DATE) AS arrival_day,
        CAST(sum(copies) AS BIGINT) AS received_rows,
        CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
        count(*) FILTER (arrived_at > load_date + INTERVAL 24 HOUR) AS late_rows,
        count(*) FILTER (order_id || customer_id || product_id IS NULL) AS unkeyed_rows,
        count(DISTINCT load_date) AS deliveries, min(load_date) AS oldest_load_date
    FROM (SELECT *, count(*) AS copies FROM order_feed GROUP BY ALL)
    GROUP BY 1, 2
"""
