"""DuckDB SQL queries that define the expected output of each load job."""

from __future__ import annotations

from collections.abc import Sequence

from vaultwright.duckdb_sql import (
    ALL_TOTALS,
    ATTRIBUTES,
    ENTITIES,
    HUBS_AND_LINKS,
    KEYED_EXTRACT,
    KEYED_FEED,
    KEYS,
    MEASURES,
    POSTAL_CODE_TEXT,
    SATELLITE_KEYS,
    fold,
    hash_key_sql,
    number,
    distinct_rows_sql,
    union,
)

LOAD_DATE_SQL = "TIMESTAMP '2024-01-01' AS load_date"
NULL_END_DATE_SQL = "CAST(NULL AS TIMESTAMP) AS load_end_date"
RECORD_SOURCE_SQL = "'sales_extract' AS record_source"


def _extract_hub(entity: str) -> str:
    return f"""
        SELECT hub_{entity}_id, min({entity}_key) AS {entity}_id, {LOAD_DATE_SQL}, {RECORD_SOURCE_SQL}
        FROM {KEYED_EXTRACT} WHERE {entity}_key IS NOT NULL GROUP BY 1
    """


def _extract_satellite(
    entity: str, order_by: str, hash_diff_input: str, columns: str
) -> str:
    return f"""
        SELECT hub_{entity}_id, {LOAD_DATE_SQL}, {NULL_END_DATE_SQL}, {hash_key_sql(hash_diff_input)} AS hash_diff,
            {columns}, {RECORD_SOURCE_SQL}
        FROM {KEYED_EXTRACT} WHERE {entity}_key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY hub_{entity}_id ORDER BY {entity}_key, {order_by}) = 1
    """


def _new_key_rows(table: str, columns: str, tiebreaker: str) -> str:
    key = KEYS[table]
    return f"""
        SELECT {columns}, load_date, record_source FROM {KEYED_FEED}
        WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {table})
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY load_date, record_source, {tiebreaker}
        ) = 1
    """


def _merged_keys(table: str, columns: str) -> str:
    new_rows = _new_key_rows(table, f"{KEYS[table]}, {columns}", "row_id")
    return f"({distinct_rows_sql(table)} UNION ALL ({new_rows}))"


def merged_history(key: str, attributes: Sequence[str], stored_table: str = "") -> str:
    """Build a query for all satellite versions after merging the feed into `stored_table`, if any."""
    columns = [
        f"{number(name)} AS {name}" if name in MEASURES else name for name in attributes
    ]
    versions_sql = f"""
        SELECT {key}, load_date, {NULL_END_DATE_SQL}, {hash_key_sql(*attributes)} AS hash_diff, {", ".join(columns)},
            record_source, true AS is_new
        FROM {KEYED_FEED} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key}, load_date ORDER BY row_id DESC) = 1
    """
    if stored_table:
        versions_sql = f"""
            SELECT * FROM ({versions_sql}) ANTI JOIN {stored_table} USING ({key}, load_date)
            UNION ALL SELECT DISTINCT *, false FROM {stored_table}
        """
    window = f"(PARTITION BY {key} ORDER BY load_date)"
    return f"""(
        SELECT * REPLACE (if(is_new OR is_closed, next_load_date, load_end_date) AS load_end_date)
        FROM (
            SELECT *, lead(load_date) OVER {window} AS next_load_date,
                NOT is_new AND lead(is_new, 1, false) OVER {window} AS is_closed
            FROM (
                SELECT * FROM ({versions_sql})
                QUALIFY NOT is_new OR hash_diff IS DISTINCT FROM lag(hash_diff) OVER {window}
            )
        )
    )"""


def _merged_satellite(satellite: str) -> str:
    return merged_history(KEYS[satellite], ATTRIBUTES[satellite], satellite)


VERSION_COLUMNS = "* EXCLUDE (is_new, next_load_date, is_closed)"

EXTRACT_HASH_KEYS = f"""
    SELECT customer_key, product_key, order_key, hub_customer_id, hub_product_id, hub_order_id
    FROM {KEYED_EXTRACT}
"""

EXTRACT_ROW_NUMBERS = """
    SELECT row_number() OVER (
        ORDER BY ship_mode, segment, country, city, state, postal_code, region, category,
            sub_category, sales, quantity, discount, profit
    ) AS row_id, *
    FROM sales_extract
"""

EXTRACT_HUB_CUSTOMER = _extract_hub("customer")
EXTRACT_HUB_PRODUCT = _extract_hub("product")
EXTRACT_HUB_ORDER = _extract_hub("order")

EXTRACT_LINK_ORDER_CUSTOMER = f"""
    SELECT DISTINCT {hash_key_sql("hub_order_id", "hub_customer_id")} AS link_order_customer_id,
        hub_customer_id, hub_order_id, {LOAD_DATE_SQL}, {RECORD_SOURCE_SQL}
    FROM {KEYED_EXTRACT} WHERE order_key IS NOT NULL AND customer_key IS NOT NULL
"""

EXTRACT_SAT_CUSTOMER = _extract_satellite(
    "customer", "segment", "segment", "segment AS customer_name, segment"
)
EXTRACT_SAT_CUSTOMER_LOCATION = _extract_satellite(
    "customer",
    "region NULLS LAST, country, state, city",
    f"country || region || state || city || {POSTAL_CODE_TEXT}",
    "country, region, state, city, CAST(postal_code AS VARCHAR) AS postal_code",
)
EXTRACT_SAT_PRODUCT = _extract_satellite(
    "product",
    "category",
    "category || sub_category",
    "sub_category AS product_name, category, sub_category",
)
EXTRACT_SAT_ORDER = _extract_satellite("order", "ship_mode", "ship_mode", "ship_mode")

EXTRACT_SAT_ORDER_PRODUCT = f"""
    SELECT {hash_key_sql("hub_order_id", "hub_product_id", "row_id")} AS link_order_product_id,
        hub_order_id, hub_product_id, row_id, {LOAD_DATE_SQL}, {NULL_END_DATE_SQL},
        {hash_key_sql(" || ".join(MEASURES))} AS hash_diff,
        {", ".join(f"{number(measure)} AS {measure}" for measure in MEASURES)}, {RECORD_SOURCE_SQL}
    FROM {KEYED_EXTRACT} WHERE order_key IS NOT NULL AND product_key IS NOT NULL
"""

EXTRACT_LINK_ORDER_PRODUCT = f"""
    SELECT link_order_product_id, hub_order_id, hub_product_id, row_id, load_date, record_source
    FROM ({EXTRACT_SAT_ORDER_PRODUCT})
"""

EXTRACT_VAULT_LOAD = union(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM ({query})"
    for table, query in {
        "hub_customer": EXTRACT_HUB_CUSTOMER,
        "hub_product": EXTRACT_HUB_PRODUCT,
        "hub_order": EXTRACT_HUB_ORDER,
        "link_order_customer": EXTRACT_LINK_ORDER_CUSTOMER,
        "link_order_product": EXTRACT_LINK_ORDER_PRODUCT,
        "sat_customer": EXTRACT_SAT_CUSTOMER,
        "sat_customer_location": EXTRACT_SAT_CUSTOMER_LOCATION,
        "sat_product": EXTRACT_SAT_PRODUCT,
        "sat_order": EXTRACT_SAT_ORDER,
        "sat_order_product": EXTRACT_SAT_ORDER_PRODUCT,
    }.items()
)

EXTRACT_TO_CATEGORY_SALES = f"""
    SELECT category, sub_category, {ALL_TOTALS}
    FROM ({EXTRACT_SAT_ORDER_PRODUCT}) JOIN ({EXTRACT_SAT_PRODUCT}) USING (hub_product_id)
    GROUP BY ALL ORDER BY total_profit DESC NULLS FIRST
"""

EXTRACT_CURRENT_CUSTOMERS = f"""
    SELECT hub_customer_id, customer_id, customer_name, segment, country, region, state, city,
        postal_code, h.load_date AS hub_load_date, s.load_date AS sat_load_date
    FROM ({EXTRACT_HUB_CUSTOMER}) h
    JOIN ({EXTRACT_SAT_CUSTOMER}) s USING (hub_customer_id)
    JOIN ({EXTRACT_SAT_CUSTOMER_LOCATION}) USING (hub_customer_id)
"""

EXTRACT_CURRENT_ORDERS = f"""
    SELECT hub_order_id, order_id, ship_mode, customer_id, customer_name, segment,
        h.load_date AS hub_load_date, s.load_date AS sat_load_date
    FROM ({EXTRACT_LINK_ORDER_CUSTOMER})
    JOIN ({EXTRACT_HUB_ORDER}) h USING (hub_order_id)
    JOIN ({EXTRACT_SAT_ORDER}) s USING (hub_order_id)
    JOIN ({EXTRACT_HUB_CUSTOMER}) USING (hub_customer_id)
    JOIN ({EXTRACT_SAT_CUSTOMER}) USING (hub_customer_id)
"""

FEED_HASH_STAGE = f"""
    SELECT row_id, load_date, record_source,
        {", ".join(f"{hash_key_sql(f'{entity}_id')} AS hub_{entity}_id" for entity in ENTITIES)},
        {hash_key_sql("hub_order_id", "hub_customer_id")} AS link_order_customer_id,
        {hash_key_sql("hub_order_id", "hub_product_id", "row_id")} AS link_order_product_id,
        {hash_key_sql(*ATTRIBUTES["sat_customer"])} AS customer_diff,
        {hash_key_sql(*ATTRIBUTES["sat_customer_location"])} AS location_diff,
        {hash_key_sql(*ATTRIBUTES["sat_product"])} AS product_diff,
        {hash_key_sql("ship_mode")} AS order_diff,
        {hash_key_sql(*MEASURES)} AS position_diff
    FROM {distinct_rows_sql("order_feed")}
"""

FEED_VAULT_INITIAL_LOAD = union(
    [
        f"""SELECT '{table}' AS table_name, count(DISTINCT {KEYS[table]}) AS row_count,
            CAST(NULL AS BIGINT) AS open_rows FROM {KEYED_FEED}"""
        for table in HUBS_AND_LINKS
    ]
    + [
        f"""SELECT '{table}', count(*), count(*) - count(load_end_date)
            FROM {merged_history(key, ATTRIBUTES[table])}"""
        for table, key in SATELLITE_KEYS.items()
    ]
)

FEED_RUN_LOAD = FEED_VAULT_INITIAL_LOAD

FEED_VAULT_MERGE = union(
    [
        f"""SELECT '{table}' AS table_name, count(*) AS inserted_rows, 0 AS closed_rows
            FROM ({_new_key_rows(table, KEYS[table], "row_id")})"""
        for table in HUBS_AND_LINKS
    ]
    + [f"""SELECT '{table}', count(*) FILTER (is_new), count(*) FILTER (is_closed)
            FROM {_merged_satellite(table)}""" for table in SATELLITE_KEYS]
)

FEED_LOAD_RESTART = (
    f"SELECT {VERSION_COLUMNS} FROM {merged_history('hub_order_id', ['ship_mode'])}"
)

HUB_MERGE = union(
    _new_key_rows(
        f"hub_{entity}",
        f"'hub_{entity}' AS hub, hub_{entity}_id AS hash_key, {entity}_id AS business_key",
        f"{entity}_id",
    )
    for entity in ENTITIES
)

HUB_MULTI_SOURCE = f"""
    SELECT hub_customer_id, customer_id, load_date, record_source, sources, last_load_date
    FROM {KEYED_FEED} JOIN (
        SELECT hub_customer_id, max(load_date) AS last_load_date,
            string_agg(DISTINCT record_source, ',' ORDER BY record_source) AS sources
        FROM {KEYED_FEED} GROUP BY 1
    ) USING (hub_customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY hub_customer_id ORDER BY arrived_at, load_date, record_source, customer_id
    ) = 1
"""

LINK_ORDER_CUSTOMER_MERGE = _new_key_rows(
    "link_order_customer",
    "link_order_customer_id, hub_customer_id, hub_order_id",
    "row_id",
)
LINK_ORDER_PRODUCT_MERGE = _new_key_rows(
    "link_order_product",
    "link_order_product_id, hub_order_id, hub_product_id, row_id",
    "row_id",
)

SAT_CUSTOMER_DELTA = f"""
    SELECT hub_customer_id, load_date, hash_diff, customer_name, segment, record_source
    FROM {_merged_satellite("sat_customer")} WHERE is_new
"""

SAT_CUSTOMER_LOCATION_MERGE = (
    f"SELECT {VERSION_COLUMNS} FROM {_merged_satellite('sat_customer_location')}"
)

SAT_ORDER_PRODUCT_MERGE = f"""
    SELECT link_order_product_id, load_date, if(is_new, 'insert', 'close') AS action, load_end_date,
        hash_diff, sales, quantity, discount, profit, record_source
    FROM {_merged_satellite("sat_order_product")} WHERE is_new OR is_closed
"""

SAT_PRODUCT_BACKFILL = f"""
    SELECT hub_product_id, load_date, next_load_date AS load_end_date, hash_diff, product_name,
        category, sub_category, record_source, if(is_new, 'feed', 'stored') AS origin
    FROM {_merged_satellite("sat_product")}
    WHERE hub_product_id IN (
        SELECT hub_product_id FROM {KEYED_FEED} WHERE arrived_at > load_date + INTERVAL 24 HOUR
    )
"""

SAT_ORDER_DATES_LOAD = f"""
    SELECT {VERSION_COLUMNS} FROM {merged_history("hub_order_id", ["order_date", "ship_date"])}
"""

SAT_ORDER_CUSTOMER_PERIODS_LOAD = f"""
    WITH observed AS (
        SELECT link_order_customer_id, hub_order_id, hub_customer_id, load_date, record_source
        FROM {KEYED_FEED} WHERE link_order_customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY hub_order_id, load_date ORDER BY row_id DESC) = 1
    ), handovers AS (
        SELECT * FROM observed
        QUALIFY hub_customer_id IS DISTINCT FROM
            lag(hub_customer_id) OVER (PARTITION BY hub_order_id ORDER BY load_date)
    )
    SELECT link_order_customer_id, hub_order_id, hub_customer_id, load_date,
        lead(load_date) OVER (PARTITION BY hub_order_id ORDER BY load_date) AS load_end_date,
        record_source
    FROM handovers
"""

LINK_CUSTOMER_PRODUCT_LOAD = f"""
    SELECT {hash_key_sql("hub_customer_id", "hub_product_id")} AS link_customer_product_id,
        hub_customer_id, hub_product_id, min(greatest(c.load_date, p.load_date)) AS load_date,
        'derived' AS record_source
    FROM link_order_customer c JOIN link_order_product p USING (hub_order_id)
    GROUP BY hub_customer_id, hub_product_id
"""

CUSTOMER_SAME_AS = f"""
    WITH RECURSIVE identities AS (
        SELECT DISTINCT hub_customer_id AS customer,
            nullif({fold("customer_name")}, '') AS name, nullif({fold("postal_code")}, '') AS code
        FROM {KEYED_FEED} WHERE customer_id IS NOT NULL
    ), matches AS (
        SELECT DISTINCT a.customer AS here, b.customer AS there
        FROM identities a JOIN identities b USING (name, code)
    ), reachable (customer, here) AS (
        SELECT customer, customer FROM identities
        UNION SELECT customer, there FROM reachable JOIN matches USING (here)
    )
    SELECT customer AS hub_customer_id, min(here) AS master_customer_id, count(*) AS group_size
    FROM reachable GROUP BY 1
"""

VAULT_DEPLOY = union(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS key_count,
        {"count(*) - count(load_end_date)" if table in SATELLITE_KEYS else "NULL"} AS open_rows,
        min(load_date) AS first_load, max(load_date) AS last_load
    FROM {distinct_rows_sql(table)}
    """ for table, key in KEYS.items())

DEPLOYED_VAULT_LOAD = f"""
    SELECT hub_order_id, {fold("order_id")} AS order_id, ship_mode,
        {fold("customer_id")} AS customer_id, customer_name, segment, s.load_date AS sat_load_date
    FROM {_merged_keys("link_order_customer", "hub_customer_id, hub_order_id")}
    JOIN {_merged_keys("hub_order", "order_id")} USING (hub_order_id)
    JOIN {_merged_keys("hub_customer", "customer_id")} USING (hub_customer_id)
    JOIN {_merged_satellite("sat_order")} s USING (hub_order_id)
    JOIN {_merged_satellite("sat_customer")} c USING (hub_customer_id)
    WHERE s.load_end_date IS NULL AND c.load_end_date IS NULL
"""
