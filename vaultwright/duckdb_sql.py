"""Shared SQL fragments for the DuckDB reference queries in each package's `sql` module.

Each query defines a job's expected output as simply as possible, using tables registered under
their own names. The jobs do not use these queries; the tests compare each job against its query.
"""

from __future__ import annotations

from collections.abc import Iterable

ENTITIES = ("customer", "product", "order")
HUBS_AND_LINKS = (
    "hub_customer",
    "hub_product",
    "hub_order",
    "link_order_customer",
    "link_order_product",
)
SATELLITE_KEYS = {
    "sat_customer": "hub_customer_id",
    "sat_customer_location": "hub_customer_id",
    "sat_product": "hub_product_id",
    "sat_order": "hub_order_id",
    "sat_order_product": "link_order_product_id",
}
KEYS = {**{table: f"{table}_id" for table in HUBS_AND_LINKS}, **SATELLITE_KEYS}
ATTRIBUTES = {
    "sat_customer": ("customer_name", "segment"),
    "sat_customer_location": ("country", "region", "state", "city", "postal_code"),
    "sat_product": ("product_name", "category", "sub_category"),
    "sat_order": ("ship_mode",),
    "sat_order_product": ("sales", "quantity", "discount", "profit"),
}
MEASURES = ATTRIBUTES["sat_order_product"]


def fold(expr: str) -> str:
    """Return SQL that trims spaces and uppercases a string.

    Sharp s is replaced explicitly because DuckDB's `upper` does not convert it to SS.
    """
    return f"upper(replace(trim({expr}, ' '), 'ß', 'SS'))"


def token(value: str) -> str:
    """Return SQL that normalizes a value for hashing."""
    return fold(f"coalesce(CAST({value} AS VARCHAR), '<NULL>')")


def hash_key_sql(*values: str) -> str:
    """Return SQL that computes the hash key of the given values."""
    return f"md5(concat_ws('^^', {', '.join(map(token, values))}))"


def is_well_formed_sql(measure: str) -> str:
    """Return a SQL predicate that checks whether a staged measure has a valid numeric format."""
    pattern = "[+-]?[0-9]+" if measure == "quantity" else "[+-]?[0-9]*[.]?[0-9]+"
    return f"regexp_full_match(trim({measure}, ' '), '{pattern}')"


def number(measure: str) -> str:
    """Return SQL that casts a staged measure to its vault type, yielding null if it is invalid."""
    types = {"quantity": ("INTEGER", 0), "discount": ("DECIMAL(5,4)", 4)}
    data_type, scale = types.get(measure, ("DECIMAL(15,2)", 2))
    rounded = f"TRY_CAST(trim({measure}, ' ') AS DECIMAL(38,{scale}))"
    return f"CASE WHEN {is_well_formed_sql(measure)} THEN TRY_CAST({rounded} AS {data_type}) END"


def union(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def distinct_rows_sql(table: str) -> str:
    """Return a subquery that deduplicates a table's rows."""
    return f"(SELECT DISTINCT * FROM {table})"


def still_open(satellite: str) -> str:
    """Return a subquery that selects a satellite's distinct open versions."""
    return f"(SELECT DISTINCT * FROM {satellite} WHERE load_end_date IS NULL)"


def is_valid_at_sql(alias: str, as_of: str) -> str:
    """Return a SQL predicate that checks whether the aliased version is valid at `as_of`."""
    return f"{alias}.load_date <= {as_of} AND coalesce({alias}.load_end_date > {as_of}, true)"


def latest_version_sql(satellite: str, condition: str = "load_end_date IS NULL") -> str:
    """Return a subquery that selects each key's latest version matching `condition`.

    The satellite is aliased as `v`. The default condition selects the current version.
    """
    return f"""(
        SELECT * FROM {satellite} v WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {KEYS[satellite]} ORDER BY load_date DESC) = 1
    )"""


def version_at_sql(satellite: str, outer_alias: str, as_of: str) -> str:
    """Return a correlated subquery for the outer row's version valid at `as_of`, as a struct."""
    join_key = KEYS[satellite]
    return f"""(
        SELECT arg_max(v, v.load_date) FROM {satellite} v
        WHERE v.{join_key} = {outer_alias}.{join_key} AND {is_valid_at_sql("v", as_of)}
    )"""


POSTAL_CODE_TEXT = "coalesce(CAST(postal_code AS VARCHAR), 'NULL')"

# Row numbers follow file order, which DuckDB preserves.
KEYED_EXTRACT = f"""(
    SELECT *, {", ".join(f"{hash_key_sql(f'{name}_key')} AS hub_{name}_id" for name in ENTITIES)}
    FROM (
        SELECT *,
            segment || '|' || country || '|' || city || '|' || state || '|' || {POSTAL_CODE_TEXT}
                AS customer_key,
            category || '|' || sub_category AS product_key,
            ship_mode || '|' || city || '|' || {POSTAL_CODE_TEXT} AS order_key,
            row_number() OVER () AS row_id
        FROM sales_extract
    )
)"""

# A hash key is null when any ID it requires is missing.
KEYED_FEED = f"""(
    SELECT *,
        if(hub_order_id || hub_customer_id IS NULL, NULL,
            {hash_key_sql("hub_order_id", "hub_customer_id")}) AS link_order_customer_id,
        if(hub_order_id || hub_product_id IS NULL, NULL,
            {hash_key_sql("hub_order_id", "hub_product_id", "row_id")}) AS link_order_product_id
    FROM (
        SELECT DISTINCT *,
            if(customer_id IS NULL, NULL, {hash_key_sql("customer_id")}) AS hub_customer_id,
            if(product_id IS NULL, NULL, {hash_key_sql("product_id")}) AS hub_product_id,
            if(order_id IS NULL, NULL, {hash_key_sql("order_id")}) AS hub_order_id
        FROM order_feed
    )
)"""

LATEST_FEED_ROWS = """(
    SELECT * FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY load_date DESC) = 1
)"""

POSITIONS = f"""(
    SELECT l.*, sales, quantity, discount, profit
    FROM {distinct_rows_sql("link_order_product")} l
    JOIN {latest_version_sql("sat_order_product")} USING (link_order_product_id)
)"""

MONEY_TOTALS = "sum(sales) AS total_sales, sum(profit) AS total_profit"
ALL_TOTALS = f"{MONEY_TOTALS}, CAST(sum(quantity) AS BIGINT) AS total_quantity"
