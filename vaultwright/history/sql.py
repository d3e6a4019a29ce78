"""DuckDB reference queries that define the expected output of each history job."""

from __future__ import annotations

from vaultwright.duckdb_sql import (
    ALL_TOTALS,
    ATTRIBUTES,
    KEYS,
    MEASURES,
    MONEY_TOTALS,
    POSITIONS,
    SATELLITE_KEYS,
    is_valid_at_sql,
    fold,
    latest_version_sql,
    distinct_rows_sql,
    union,
    version_at_sql,
)

_VERSIONS = union(f"""SELECT DISTINCT '{table}' AS table_name, {key} AS hash_key,
            load_date, load_end_date, hash_diff
        FROM {table}""" for table, key in SATELLITE_KEYS.items())

ALL_VERSIONS = f"""(
    SELECT *, lead(load_date) OVER history AS next_load_date,
        lag(hash_diff) OVER history AS last_diff
    FROM ({_VERSIONS}) WINDOW history AS (PARTITION BY table_name, hash_key ORDER BY load_date)
)"""

PRODUCT_HISTORY = f"""
    SELECT product_id, product_name, category, sub_category, v.load_date AS valid_from,
        ifnull(load_end_date, TIMESTAMP '9999-12-31') AS valid_to
    FROM {distinct_rows_sql("sat_product")} v JOIN {distinct_rows_sql("hub_product")} USING (hub_product_id)
    WHERE product_id = 'PR-000000000' ORDER BY valid_from
"""

_CHANGED_ATTRIBUTES = ", ".join(
    f"if({fold(name)} IS DISTINCT FROM lag({fold(name)}) OVER history, '{name}', NULL)"
    for name in ATTRIBUTES["sat_product"]
)

PRODUCT_CHANGE_LOG = f"""
    SELECT hub_product_id, product_id, product_name, category, sub_category, v.load_date,
        load_end_date, CAST(row_number() OVER history AS INTEGER) AS version_no,
        if(row_number() OVER history = 1, NULL, concat_ws(',', {_CHANGED_ATTRIBUTES})) AS changed
    FROM {distinct_rows_sql("sat_product")} v JOIN {distinct_rows_sql("hub_product")} USING (hub_product_id)
    WINDOW history AS (PARTITION BY hub_product_id ORDER BY v.load_date)
"""

SALES_RESTATEMENTS = f"""
    SELECT CAST(date_trunc('month', first_load) AS DATE) AS first_month,
        CAST(date_trunc('month', load_date) AS DATE) AS restated_month,
        count(*) AS restatements, count(DISTINCT link_order_product_id) AS positions,
        sum(ifnull(sales, 0) - ifnull(old_sales, 0)) AS sales_change,
        sum(ifnull(profit, 0) - ifnull(old_profit, 0)) AS profit_change,
        CAST(sum(ifnull(quantity, 0)) - sum(ifnull(old_quantity, 0)) AS BIGINT) AS quantity_change
    FROM (
        SELECT *, min(load_date) OVER history AS first_load,
            {", ".join(f"lag({name}) OVER history AS old_{name}" for name in MEASURES)}
        FROM {distinct_rows_sql("sat_order_product")}
        WINDOW history AS (PARTITION BY link_order_product_id ORDER BY load_date)
    )
    WHERE load_date > first_load
        AND ({" OR ".join(f"{name} IS DISTINCT FROM old_{name}" for name in MEASURES)})
    GROUP BY ALL
"""

LOAD_LINEAGE = union(f"""
    SELECT '{table}' AS table_name, record_source, load_date, count(*) AS loaded_rows,
        count(*) FILTER (load_date = first_load) AS new_keys,
        {"count(*) - count(load_end_date)" if table in SATELLITE_KEYS else "NULL"} AS still_open
    FROM (SELECT *, min(load_date) OVER (PARTITION BY {key}) AS first_load FROM {distinct_rows_sql(table)})
    GROUP BY record_source, load_date
    """ for table, key in KEYS.items())

_CUSTOMER_AS_OF_CONDITION = is_valid_at_sql("v", "TIMESTAMP '2022-12-05 02:00:00'")

CUSTOMERS_AS_OF = f"""
    SELECT hub_customer_id, customer_id, customer_name, segment, country, region, state, city,
        postal_code, s.load_date AS sat_load_date, l.load_date AS location_load_date
    FROM {distinct_rows_sql("hub_customer")}
    JOIN {latest_version_sql("sat_customer", _CUSTOMER_AS_OF_CONDITION)} s USING (hub_customer_id)
    LEFT JOIN {latest_version_sql("sat_customer_location", _CUSTOMER_AS_OF_CONDITION)} l USING (hub_customer_id)
"""

_SALES_AS_OF_TIMESTAMP = "TIMESTAMP '2023-07-03 02:00:00'"

CATEGORY_SALES_AS_OF = f"""
    SELECT category, sub_category, count(*) AS positions, {ALL_TOTALS}
    FROM {distinct_rows_sql("link_order_product")} l
    JOIN {latest_version_sql("sat_order_product", is_valid_at_sql("v", _SALES_AS_OF_TIMESTAMP))} USING (link_order_product_id)
    JOIN {latest_version_sql("sat_product", is_valid_at_sql("v", _SALES_AS_OF_TIMESTAMP))} USING (hub_product_id)
    WHERE l.load_date <= {_SALES_AS_OF_TIMESTAMP} GROUP BY ALL
"""

CATEGORY_SALES_RECLASSIFIED = f"""
    SELECT sold.category AS sold_category, today.category AS current_category,
        count(*) AS positions, {MONEY_TOTALS}
    FROM (SELECT *, {version_at_sql("sat_product", "p", "p.load_date")} AS sold FROM {POSITIONS} p)
    LEFT JOIN {latest_version_sql("sat_product")} today USING (hub_product_id)
    GROUP BY ALL
"""


def _with_customer(relation: str, as_of_column: str) -> str:
    return f"""(
        SELECT *, {version_at_sql("sat_customer", "r", f"r.{as_of_column}")} AS person,
            {version_at_sql("sat_customer_location", "r", f"r.{as_of_column}")} AS place
        FROM {relation} r
    )"""


ORDER_CUSTOMER_POINT_IN_TIME = f"""
    SELECT link_order_customer_id, hub_order_id, hub_customer_id, load_date,
        person.customer_name, person.segment, person.load_date AS customer_load_date,
        place.region, place.state, place.city, place.load_date AS location_load_date
    FROM {_with_customer(distinct_rows_sql("link_order_customer"), "load_date")}
"""

CUSTOMER_SNAPSHOT_INDEX = f"""
    WITH snapshots AS (
        SELECT *, unnest(
            generate_series(TIMESTAMP '2021-02-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH)
        ) AS snapshot_at
        FROM {distinct_rows_sql("hub_customer")}
    )
    SELECT hub_customer_id, snapshot_at,
        person.load_date AS customer_load_date, place.load_date AS location_load_date
    FROM {_with_customer("snapshots", "snapshot_at")} WHERE snapshot_at >= load_date
"""

CUSTOMER_TIMELINE = f"""
    WITH boundaries AS (
        SELECT hub_customer_id, unnest([load_date, load_end_date]) AS valid_from FROM sat_customer
        UNION SELECT hub_customer_id, unnest([load_date, load_end_date]) FROM sat_customer_location
    ), periods AS (
        SELECT *,
            lead(valid_from) OVER (PARTITION BY hub_customer_id ORDER BY valid_from) AS valid_to
        FROM boundaries WHERE valid_from IS NOT NULL
    )
    SELECT hub_customer_id, valid_from, valid_to, person.customer_name, person.segment,
        place.country, place.region, place.state, place.city, place.postal_code
    FROM {_with_customer("periods", "valid_from")}
    WHERE coalesce(person.load_date, place.load_date) IS NOT NULL
"""

SAT_END_DATE_REPAIR = f"""
    SELECT table_name, hash_key, load_date, load_end_date AS old_end_date,
        next_load_date AS new_end_date
    FROM {ALL_VERSIONS}
    WHERE next_load_date IS NOT NULL AND load_end_date IS DISTINCT FROM next_load_date
"""

SAT_COMPACTION = f"""
    SELECT table_name, hash_key, min(load_date) AS load_date,
        last(load_end_date ORDER BY load_date) AS load_end_date, hash_diff, count(*) AS versions
    FROM (
        SELECT *, count(*) FILTER (hash_diff IS DISTINCT FROM last_diff) OVER (
            PARTITION BY table_name, hash_key ORDER BY load_date
        ) AS run
        FROM {ALL_VERSIONS}
    )
    GROUP BY table_name, hash_key, run, hash_diff HAVING count(*) > 1
"""


def _positions_as_of(as_of: str) -> str:
    def as_of_join_sql(satellite: str) -> str:
        return f"{latest_version_sql(satellite, is_valid_at_sql('v', as_of))} USING ({KEYS[satellite]})"

    return f"""(
        SELECT link_order_product_id, hub_order_id, hub_product_id, hub_customer_id, ship_mode,
            category, sub_category, segment, region, sales, quantity, discount, profit
        FROM (SELECT DISTINCT * FROM link_order_product WHERE load_date <= {as_of})
        JOIN {as_of_join_sql("sat_order_product")}
        LEFT JOIN (
            SELECT * FROM link_order_customer WHERE load_date <= {as_of}
            QUALIFY row_number() OVER (
                PARTITION BY hub_order_id ORDER BY load_date DESC, hub_customer_id
            ) = 1
        ) USING (hub_order_id)
        LEFT JOIN {as_of_join_sql("sat_order")}
        LEFT JOIN {as_of_join_sql("sat_product")}
        LEFT JOIN {as_of_join_sql("sat_customer")}
        LEFT JOIN {as_of_join_sql("sat_customer_location")}
    )"""


POSITION_CHANGE_EXPORT = f"""
    WITH earlier AS {_positions_as_of("TIMESTAMP '2023-07-03 02:00:00'")},
        later AS {_positions_as_of("TIMESTAMP '2024-01-01'")}
    SELECT link_order_product_id,
        if(link_order_product_id IN (SELECT link_order_product_id FROM earlier), 'update', 'insert')
            AS change,
        * EXCLUDE (link_order_product_id)
    FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT link_order_product_id, 'delete', * EXCLUDE (link_order_product_id)
    FROM earlier ANTI JOIN later USING (link_order_product_id)
"""

_WITHDRAWN = """coalesce(
    record_source = 'web_shop' AND load_date >= '2023-07-01' AND load_date < '2023-10-01', false
)"""
_CHILDREN = {
    "link_order_customer": [],
    "link_order_product": ["sat_order_product"],
    "hub_customer": ["sat_customer", "sat_customer_location", "link_order_customer"],
    "hub_product": ["sat_product", "link_order_product"],
    "hub_order": ["sat_order", "link_order_customer", "link_order_product"],
}


def _is_retained_sql(table: str) -> str:
    key = KEYS[table]
    reference_checks = [
        f"{key} IN (SELECT {key} FROM {child} WHERE {_is_retained_sql(child)})"
        for child in _CHILDREN.get(table, [])
    ]
    return f"({' OR '.join([f'NOT {_WITHDRAWN}', *reference_checks])})"


VAULT_LOAD_ROLLBACK = union(
    [f"""
        SELECT '{table}' AS table_name, {key} AS hash_key, load_date,
            if({_is_retained_sql(table)}, 'keep', 'remove') AS action,
            CAST(NULL AS TIMESTAMP) AS new_end_date
        FROM {distinct_rows_sql(table)} WHERE {_WITHDRAWN}
        """ for table, key in KEYS.items()]
    + [f"""
        SELECT '{table}', {key}, min(load_date), 'restore', last(load_end_date ORDER BY load_date)
        FROM (
            SELECT *, count_if(NOT {_WITHDRAWN}) OVER (PARTITION BY {key} ORDER BY load_date) AS run
            FROM {distinct_rows_sql(table)}
        )
        WHERE run > 0 GROUP BY {key}, run HAVING count(*) > 1
        """ for table, key in SATELLITE_KEYS.items()]
)
