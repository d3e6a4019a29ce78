"""DuckDB reference queries that define the expected output of each data quality check."""

from __future__ import annotations

from vaultwright.duckdb_sql import (
    ATTRIBUTES,
    ENTITIES,
    KEYED_EXTRACT,
    KEYED_FEED,
    KEYS,
    MEASURES,
    SATELLITE_KEYS,
    fold,
    hash_key_sql,
    latest_version_sql,
    number,
    distinct_rows_sql,
    still_open,
    union,
    is_well_formed_sql,
)
from vaultwright.history.sql import ALL_VERSIONS
from vaultwright.quality.values import DOMAINS

STAGING_TABLES = ("sales_extract", "order_feed")
HUB_SATELLITES = ("sat_customer", "sat_customer_location", "sat_product", "sat_order")

_UNPARSEABLE_MEASURE_PREDICATE = " OR ".join(
    f"({name} IS NOT NULL AND {number(name)} IS NULL)" for name in MEASURES
)
_DOMAIN_VIOLATION_PREDICATE = " OR ".join(
    f"{fold(column)} NOT IN {tuple(value.upper() for value in values)}"
    for column, values in DOMAINS.items()
)

FEED_VALIDATION = f"""
    SELECT row_id, load_date, record_source, concat_ws(',',
        if({_UNPARSEABLE_MEASURE_PREDICATE}, 'bad_measure', NULL),
        if({number("discount")} < 0 OR {number("discount")} > 1, 'discount_range', NULL),
        if(order_id || customer_id || product_id IS NULL, 'missing_key', NULL),
        if({_DOMAIN_VIOLATION_PREDICATE}, 'unknown_value', NULL)
    ) AS faults
    FROM {distinct_rows_sql("order_feed")} WHERE faults != ''
"""

DQ_STAGE_DOMAINS = union(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value,
        count(*) AS staged_rows, min(known) AS suggestion
    FROM {table} LEFT JOIN (SELECT unnest({list(values)}) AS known) ON {fold(column)} = upper(known)
    WHERE {column} NOT IN {values} GROUP BY {column}
    """ for table in STAGING_TABLES for column, values in DOMAINS.items())

DQ_MEASURES = union(f"""
    SELECT '{table}' AS table_name, '{name}' AS measure, count(*) AS checked,
        count(*) - count({name}) AS missing,
        count(*) FILTER (NOT {is_well_formed_sql(name)}) AS malformed,
        count(*) FILTER ({is_well_formed_sql(name)}) - count({number(name)}) AS overflow,
        count(*) FILTER ('{name}' = 'discount' AND {number(name)} NOT BETWEEN 0 AND 1)
            AS out_of_range
    FROM {table}
    """ for table in STAGING_TABLES for name in MEASURES)

# Maximum length of each staged value, as defined by its target vault column.
_FEED_LIMITS = {
    "order_id": 50,
    "ship_mode": 50,
    "customer_id": 255,
    "customer_name": 255,
    "segment": 50,
    "country": 100,
    "city": 100,
    "state": 50,
    "postal_code": 20,
    "region": 50,
    "product_id": 100,
    "category": 100,
    "sub_category": 100,
    "product_name": 500,
    "record_source": 50,
}
_EXTRACT_LIMITS = {"customer_key": 255, "product_key": 100, "order_key": 50}

DQ_LENGTHS = union(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS max_length,
        count({column}) AS checked, count(*) FILTER (length({column}) > {limit}) AS too_long,
        CAST(max(length({column})) AS INTEGER) AS longest
    FROM {relation}
    """
    for table, relation, limits in [
        ("order_feed", "order_feed", _FEED_LIMITS),
        ("sales_extract", KEYED_EXTRACT, _EXTRACT_LIMITS),
    ]
    for column, limit in limits.items()
)

DQ_HASH_COLLISIONS = union(f"""
    SELECT 'hub_{name}' AS hub, {hash_key_sql("id")} AS hash_key, count(*) AS spellings,
        count(DISTINCT {fold("id")}) + count(*) - count(id) AS distinct_keys,
        min(id) AS least_spelling, max(id) AS greatest_spelling
    FROM (SELECT DISTINCT {name}_id AS id FROM order_feed) GROUP BY 2 HAVING count(*) > 1
    """ for name in ENTITIES)

EXTRACT_KEY_CONFLICTS = union(
    f"""
    SELECT '{table}' AS table_name, hub_{name}_id AS hash_key,
        count(DISTINCT [{variant}]) AS variants, count(*) AS staged_rows
    FROM {KEYED_EXTRACT} WHERE {name}_key IS NOT NULL GROUP BY 2 HAVING variants > 1
    """
    for table, name, variant in [
        *[(f"hub_{name}", name, f"{name}_key") for name in ENTITIES],
        ("sat_customer_location", "customer", "region"),
    ]
)

EXTRACT_FINGERPRINT_COLLISIONS = f"""
    SELECT {hash_key_sql(" || ".join(MEASURES))} AS hash_diff,
        count(DISTINCT {hash_key_sql(*MEASURES)}) AS variants, count(*) AS staged_rows,
        count(*) - count({" || ".join(MEASURES)}) AS rows_with_null
    FROM sales_extract GROUP BY 1 HAVING variants > 1
"""

FEED_ATTRIBUTE_CONFLICTS = union(f"""
    SELECT '{table}' AS table_name, hash_key, load_date, count(DISTINCT fingerprint) AS variants,
        count(*) AS staged_rows, count(DISTINCT record_source) AS sources,
        max(row_id) AS winning_row_id, count(*) FILTER (fingerprint != winner) AS overruled_rows
    FROM (
        SELECT *, arg_max(fingerprint, row_id) OVER (PARTITION BY hash_key, load_date) AS winner
        FROM (
            SELECT *, {KEYS[table]} AS hash_key, {hash_key_sql(*ATTRIBUTES[table])} AS fingerprint
            FROM {KEYED_FEED} WHERE hash_key IS NOT NULL
        )
    )
    GROUP BY hash_key, load_date HAVING variants > 1
    """ for table in HUB_SATELLITES)

_RECONCILIATION_STATUSES = ("unkeyed", "absent", "undescribed", "unchanged", "changed")

FEED_VAULT_RECONCILIATION = f"""
    SELECT record_source, load_date, count(*) AS staged_rows,
        {", ".join(f"count(*) FILTER (class = '{name}') AS {name}" for name in _RECONCILIATION_STATUSES)}
    FROM (
        SELECT f.record_source, f.load_date, CASE
            WHEN link_order_product_id IS NULL THEN 'unkeyed'
            WHEN link_order_product_id NOT IN (SELECT link_order_product_id FROM link_order_product)
                THEN 'absent'
            WHEN hash_diff IS NULL THEN 'undescribed'
            WHEN hash_diff = {hash_key_sql(*[f"f.{name}" for name in MEASURES])} THEN 'unchanged'
            ELSE 'changed' END AS class
        FROM {KEYED_FEED} f
        LEFT JOIN {latest_version_sql("sat_order_product", "true")} USING (link_order_product_id)
    )
    GROUP BY ALL
"""

DQ_PRIMARY_KEYS = union(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS checked,
        count(*) FILTER (copies > 1) AS duplicate_keys,
        (SELECT count(*) FROM {table}) - count(*) AS surplus_rows
    FROM (
        SELECT count(*) AS copies FROM {table}
        GROUP BY {key}{", load_date" if table in SATELLITE_KEYS else ""}
    )
    """ for table, key in KEYS.items())

DQ_FOREIGN_KEYS = union(
    f"""
    SELECT '{child}' AS child_table, '{key}' AS column_name,
        '{key.removesuffix("_id")}' AS parent_table, count(*) AS checked,
        count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_keys
    FROM (
        SELECT if({key} IN (SELECT {key} FROM {key.removesuffix("_id")}), NULL, {key}) AS orphan
        FROM {child}
    )
    """
    for child, key in [
        ("link_order_customer", "hub_customer_id"),
        ("link_order_customer", "hub_order_id"),
        ("link_order_product", "hub_order_id"),
        ("link_order_product", "hub_product_id"),
        *SATELLITE_KEYS.items(),
    ]
)

_REQUIRED_COLUMNS = {
    **{f"hub_{name}": [f"{name}_id"] for name in ENTITIES},
    "link_order_customer": ["hub_customer_id", "hub_order_id"],
    "link_order_product": ["hub_order_id", "hub_product_id", "row_id"],
    **dict.fromkeys(SATELLITE_KEYS, ["hash_diff"]),
}

DQ_NOT_NULL = union(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS checked,
        count(*) FILTER ({column} IS NULL) AS null_rows
    FROM {table}
    """
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in [KEYS[table], *columns, "load_date", "record_source"]
)

DQ_HUB_BUSINESS_KEYS = union(f"""
    SELECT 'hub_{name}' AS table_name, {fold(f"{name}_id")} AS business_key,
        count(DISTINCT hub_{name}_id) AS hash_keys,
        min(hub_{name}_id) AS least_hash, max(hub_{name}_id) AS greatest_hash
    FROM hub_{name} WHERE {name}_id IS NOT NULL GROUP BY 2 HAVING hash_keys > 1
    """ for name in ENTITIES)

DQ_LINK_UNIQUENESS = union(
    f"""
    SELECT '{rule}' AS rule, CAST({key} AS VARCHAR) AS subject,
        count(DISTINCT {value}) AS found,
        min(load_date) AS first_load, max(load_date) AS last_load
    FROM {table} WHERE subject IS NOT NULL GROUP BY 2 HAVING found > 1
    """
    for rule, table, key, value in [
        (
            "pair_twice",
            "link_order_customer",
            "hub_order_id || '|' || hub_customer_id",
            "link_order_customer_id",
        ),
        (
            "order_with_several_customers",
            "link_order_customer",
            "hub_order_id",
            "hub_customer_id",
        ),
        ("row_id_twice", "link_order_product", "row_id", "link_order_product_id"),
    ]
)

DQ_ONE_CURRENT = f"""
    SELECT table_name, hash_key,
        if(count(*) = count(load_end_date), 'none_open', 'several_open') AS problem,
        count(*) - count(load_end_date) AS open_versions, count(*) AS versions,
        max(load_date) AS last_load
    FROM {ALL_VERSIONS} GROUP BY 1, 2 HAVING open_versions != 1
"""

DQ_INTERVALS = f"""
    SELECT table_name, hash_key, load_date, load_end_date, next_load_date, CASE
        WHEN load_end_date <= load_date THEN 'empty'
        WHEN ifnull(load_end_date, 'infinity') > next_load_date THEN 'overlap'
        WHEN load_end_date < next_load_date THEN 'gap' END AS problem
    FROM {ALL_VERSIONS} WHERE problem IS NOT NULL
"""

DQ_HASH_RECOMPUTE = union(
    f"""
    SELECT '{table}' AS table_name, {KEYS[table]} AS hash_key, load_date,
        {"hash_diff" if table in SATELLITE_KEYS else KEYS[table]} AS stored_hash,
        {hash_key_sql(*inputs)} AS expected_hash
    FROM {distinct_rows_sql(table)} WHERE stored_hash != expected_hash
    """
    for table, inputs in {
        **{f"hub_{name}": [f"{name}_id"] for name in ENTITIES},
        "link_order_customer": ["hub_order_id", "hub_customer_id"],
        "link_order_product": ["hub_order_id", "hub_product_id", "row_id"],
        **{table: ATTRIBUTES[table] for table in HUB_SATELLITES},
    }.items()
)

_JOINED_TABLES = {
    "order_hubs": (distinct_rows_sql("hub_order"), "hub_order_id"),
    "product_hubs": (distinct_rows_sql("hub_product"), "hub_product_id"),
    "order_versions": (still_open("sat_order"), "hub_order_id"),
    "product_versions": (still_open("sat_product"), "hub_product_id"),
    "measure_versions": (still_open("sat_order_product"), "link_order_product_id"),
}
_JOIN_MATCH_COUNTS = ", ".join(
    f"(SELECT count(*) FROM {relation} p WHERE p.{key} = l.{key}) AS {name}"
    for name, (relation, key) in _JOINED_TABLES.items()
)

DQ_VIEW_LOSSES = f"""
    SELECT *, {" * ".join(_JOINED_TABLES)} AS view_rows
    FROM (
        SELECT link_order_product_id, row_id, {_JOIN_MATCH_COUNTS} FROM {distinct_rows_sql("link_order_product")} l
    )
    WHERE view_rows != 1
"""

_OWN_COLUMNS = {**{f"hub_{name}": [f"{name}_id"] for name in ENTITIES}, **ATTRIBUTES}
_LIMIT_VIOLATIONS = union(
    [
        "SELECT 1 FROM sat_order_product WHERE discount NOT BETWEEN 0 AND 1",
        *(
            f"SELECT 1 FROM {table} WHERE length({column}) > {limit}"
            for table in KEYS
            for column, limit in _FEED_LIMITS.items()
            if column in (*_OWN_COLUMNS.get(table, ()), "record_source")
        ),
    ]
)

DQ_VAULT_AUDIT = union(
    f"""
    SELECT '{audit}' AS audit, CAST(coalesce(sum({findings}), 0) AS BIGINT) AS findings
    FROM ({query})
    """
    for audit, findings, query in [
        ("primary_keys", "surplus_rows", DQ_PRIMARY_KEYS),
        ("foreign_keys", "orphan_rows", DQ_FOREIGN_KEYS),
        ("required_columns", "null_rows", DQ_NOT_NULL),
        ("hub_business_keys", "1", DQ_HUB_BUSINESS_KEYS),
        ("repeated_pairs", "if(rule = 'pair_twice', 1, 0)", DQ_LINK_UNIQUENESS),
        ("changed_relationships", "if(rule = 'pair_twice', 0, 1)", DQ_LINK_UNIQUENESS),
        ("value_limits", "1", _LIMIT_VIOLATIONS),
        ("one_current_version", "1", DQ_ONE_CURRENT),
        ("validity_periods", "1", DQ_INTERVALS),
        ("stored_hashes", "1", DQ_HASH_RECOMPUTE),
    ]
)

# Key mapping for each table's distinct rows: `old_key`, `load_date`, `new_key` (null for orphans).
_NEW_KEYS = {
    **{f"hub_{name}": f"""
            SELECT hub_{name}_id, load_date,
                if({name}_id IS NULL, hub_{name}_id, {hash_key_sql(f"{name}_id")})
            FROM {distinct_rows_sql(f"hub_{name}")}
        """ for name in ENTITIES},
    "link_order_customer": f"""
        SELECT link_order_customer_id, l.load_date,
            if(o.new_key || c.new_key IS NULL, NULL, {hash_key_sql("o.new_key", "c.new_key")})
        FROM {distinct_rows_sql("link_order_customer")} l
        LEFT JOIN new_hub_order o ON o.old_key = hub_order_id
        LEFT JOIN new_hub_customer c ON c.old_key = hub_customer_id
    """,
    "link_order_product": f"""
        SELECT link_order_product_id, l.load_date, CASE
            WHEN o.new_key || p.new_key IS NULL THEN NULL
            WHEN row_id IS NULL THEN link_order_product_id
            ELSE {hash_key_sql("o.new_key", "p.new_key", "row_id")} END
        FROM {distinct_rows_sql("link_order_product")} l
        LEFT JOIN new_hub_order o ON o.old_key = hub_order_id
        LEFT JOIN new_hub_product p ON p.old_key = hub_product_id
    """,
    **{table: f"""
            SELECT {key}, s.load_date, new_key
            FROM {distinct_rows_sql(table)} s LEFT JOIN new_{key.removesuffix("_id")} ON old_key = {key}
        """ for table, key in SATELLITE_KEYS.items()},
}
_NEW_KEY_TABLES = ", ".join(
    f"new_{table} (old_key, load_date, new_key) AS ({query})"
    for table, query in _NEW_KEYS.items()
)
_KEY_ACTIONS = union(f"""
    SELECT '{table}' AS table_name, old_key, load_date, CASE
        WHEN new_key IS NULL THEN 'quarantine'
        WHEN row_number() OVER (
            PARTITION BY new_key{", load_date" if table in SATELLITE_KEYS else ""}
            ORDER BY load_date, old_key
        ) > 1 THEN 'fold'
        WHEN new_key != old_key THEN 'rekey' END AS action, new_key
    FROM new_{table}
    """ for table in KEYS)

VAULT_KEY_REPAIR = (
    f"WITH {_NEW_KEY_TABLES} SELECT * FROM ({_KEY_ACTIONS}) WHERE action IS NOT NULL"
)
