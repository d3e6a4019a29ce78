"""DuckDB reference queries that define the expected output of each view and report."""

from __future__ import annotations

from vaultwright.duckdb_sql import (
    ALL_TOTALS,
    LATEST_FEED_ROWS,
    MONEY_TOTALS,
    POSITIONS,
    fold,
    latest_version_sql,
    number,
    distinct_rows_sql,
    still_open,
    union,
)

ORDER_CUSTOMER = """(
    SELECT hub_order_id, hub_customer_id FROM link_order_customer
    QUALIFY row_number() OVER (
        PARTITION BY hub_order_id ORDER BY load_date DESC, hub_customer_id
    ) = 1
)"""

DETAIL_ROWS = f"""
    {distinct_rows_sql("link_order_product")}
    JOIN {still_open("sat_order_product")} USING (link_order_product_id)
    JOIN {distinct_rows_sql("hub_order")} USING (hub_order_id)
    JOIN {still_open("sat_order")} USING (hub_order_id)
    JOIN {distinct_rows_sql("hub_product")} USING (hub_product_id)
    JOIN {still_open("sat_product")} USING (hub_product_id)
"""

CURRENT_CUSTOMERS = f"""
    SELECT hub_customer_id, customer_id, customer_name, segment, country, region, state, city,
        postal_code, h.load_date AS hub_load_date, s.load_date AS sat_load_date
    FROM {distinct_rows_sql("hub_customer")} h
    JOIN {still_open("sat_customer")} s USING (hub_customer_id)
    LEFT JOIN {still_open("sat_customer_location")} USING (hub_customer_id)
"""

CURRENT_PRODUCTS = f"""
    SELECT hub_product_id, product_id, product_name, category, sub_category,
        h.load_date AS hub_load_date, s.load_date AS sat_load_date
    FROM {distinct_rows_sql("hub_product")} h JOIN {still_open("sat_product")} s USING (hub_product_id)
"""

CURRENT_ORDERS = f"""
    SELECT hub_order_id, order_id, ship_mode, customer_id, customer_name, segment,
        h.load_date AS hub_load_date, s.load_date AS sat_load_date
    FROM {distinct_rows_sql("link_order_customer")}
    JOIN {distinct_rows_sql("hub_order")} h USING (hub_order_id)
    JOIN {still_open("sat_order")} s USING (hub_order_id)
    JOIN {distinct_rows_sql("hub_customer")} USING (hub_customer_id)
    JOIN {still_open("sat_customer")} USING (hub_customer_id)
"""

ORDER_DETAILS = f"""
    SELECT order_id, ship_mode, product_id, product_name, category, sub_category,
        quantity, sales, discount, profit, row_id
    FROM {DETAIL_ROWS}
"""

CUSTOMER_LOOKUP = f"{CURRENT_CUSTOMERS} WHERE customer_id = 'CU-000000000'"
ORDER_LOOKUP = (
    f"{ORDER_DETAILS} WHERE order_id = 'SO-000000000' ORDER BY row_id NULLS LAST"
)

BUSINESS_VIEWS_PUBLISH = union(
    f"SELECT '{view}' AS view_name, count(*) AS row_count FROM ({query})"
    for view, query in {
        "v_current_customers": CURRENT_CUSTOMERS,
        "v_current_products": CURRENT_PRODUCTS,
        "v_current_orders": CURRENT_ORDERS,
        "v_order_details": ORDER_DETAILS,
    }.items()
)

SALES_FACT_MART = f"""
    SELECT link_order_product_id, row_id, order_id, product_id, customer_id, ship_mode, category,
        sub_category, segment, region, state, sales, quantity, discount, profit
    FROM {POSITIONS}
    LEFT JOIN {distinct_rows_sql("hub_order")} USING (hub_order_id)
    LEFT JOIN {latest_version_sql("sat_order")} USING (hub_order_id)
    LEFT JOIN {distinct_rows_sql("hub_product")} USING (hub_product_id)
    LEFT JOIN {latest_version_sql("sat_product")} USING (hub_product_id)
    LEFT JOIN {ORDER_CUSTOMER} USING (hub_order_id)
    LEFT JOIN {distinct_rows_sql("hub_customer")} USING (hub_customer_id)
    LEFT JOIN {latest_version_sql("sat_customer")} USING (hub_customer_id)
    LEFT JOIN {latest_version_sql("sat_customer_location")} USING (hub_customer_id)
"""

_PANELS = union(
    f"""
    SELECT '{label or "total"}' AS panel, CAST({parent} AS VARCHAR) AS parent,
        CAST({label or "NULL"} AS VARCHAR) AS label, sales, profit, quantity
    FROM details
    """
    for parent, label in [
        ("NULL", None),
        ("NULL", "category"),
        ("category", "sub_category"),
        ("NULL", "region"),
        ("region", "state"),
        ("NULL", "segment"),
        ("NULL", "ship_mode"),
        ("NULL", "discount_band"),
    ]
)

SALES_DASHBOARD = f"""
    WITH details AS (
        SELECT category, sub_category, region, state, segment, ship_mode, sales, profit, quantity,
            CASE WHEN discount > 0.5 THEN 'over 50%' WHEN discount > 0.2 THEN 'up to 50%'
                 WHEN discount > 0 THEN 'up to 20%' WHEN discount <= 0 THEN 'none'
            END AS discount_band
        FROM {DETAIL_ROWS}
        LEFT JOIN {ORDER_CUSTOMER} USING (hub_order_id)
        LEFT JOIN {latest_version_sql("sat_customer")} USING (hub_customer_id)
        LEFT JOIN {latest_version_sql("sat_customer_location")} USING (hub_customer_id)
    )
    SELECT panel, parent, label, count(*) AS positions,
        count(*) FILTER (profit < 0) AS loss_positions, {ALL_TOTALS},
        sum(profit) / nullif(sum(sales), 0) AS margin
    FROM ({_PANELS}) GROUP BY ALL
"""

SALES_BY_CATEGORY = f"""
    SELECT category, sub_category, {ALL_TOTALS} FROM {DETAIL_ROWS}
    GROUP BY ALL ORDER BY total_profit DESC NULLS FIRST
"""

CATEGORY_ORDERS = f"""
    SELECT category, {MONEY_TOTALS}, count(DISTINCT order_id) AS num_orders
    FROM {DETAIL_ROWS} GROUP BY ALL
"""

SALES_BY_REGION_SEGMENT = f"""
    SELECT ['region_segment', 'region', 'segment', 'total'][grouping(region, segment) + 1] AS level,
        region, segment, count(*) AS positions, count(DISTINCT hub_customer_id) AS customers,
        {MONEY_TOTALS}
    FROM {POSITIONS}
    LEFT JOIN {ORDER_CUSTOMER} USING (hub_order_id)
    LEFT JOIN {latest_version_sql("sat_customer")} USING (hub_customer_id)
    LEFT JOIN {latest_version_sql("sat_customer_location")} USING (hub_customer_id)
    GROUP BY CUBE (region, segment) HAVING count(*) > 0
"""

TOP_PRODUCTS = f"""
    SELECT category,
        CAST(row_number() OVER (PARTITION BY category ORDER BY sum(profit) DESC, hub_product_id)
            AS INTEGER) AS position_no,
        hub_product_id, product_id, product_name, {MONEY_TOTALS}
    FROM {POSITIONS}
    JOIN {distinct_rows_sql("hub_product")} USING (hub_product_id)
    JOIN {latest_version_sql("sat_product")} USING (hub_product_id)
    GROUP BY category, hub_product_id, product_id, product_name HAVING count(profit) > 0
    QUALIFY position_no <= 10
"""

PRODUCT_PAIRS = """
    WITH baskets AS (
        SELECT *, count(*) OVER (PARTITION BY hub_product_id) AS orders
        FROM (SELECT DISTINCT hub_order_id, hub_product_id FROM link_order_product)
    )
    SELECT a.hub_product_id AS product_a, b.hub_product_id AS product_b,
        count(*) AS orders_together, a.orders AS orders_a, b.orders AS orders_b,
        count(*) * (SELECT count(DISTINCT hub_order_id) FROM baskets) / (a.orders * b.orders)
            AS lift
    FROM baskets a JOIN baskets b USING (hub_order_id)
    WHERE a.hub_product_id < b.hub_product_id
    GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
"""

CLASSIFIED_POSITIONS = f"""
    SELECT category, sub_category, sales, discount, profit
    FROM {POSITIONS} JOIN {latest_version_sql("sat_product")} USING (hub_product_id)
"""

DISCOUNT_MARGIN_FIT = f"""
    SELECT *, CASE WHEN slope < -0.000001 THEN -intercept / slope END AS break_even_discount
    FROM (
        SELECT category, sub_category, count(*) AS positions,
            if(count(DISTINCT discount) > 1, regr_intercept(profit / sales, discount), NULL)
                AS intercept,
            if(count(DISTINCT discount) > 1, regr_slope(profit / sales, discount), NULL) AS slope
        FROM ({CLASSIFIED_POSITIONS})
        WHERE sales > 0 AND discount IS NOT NULL AND profit IS NOT NULL GROUP BY ALL
    )
"""

_MONTH_GROUP = f"""
    {fold("category")} AS category, CAST(date_trunc('month', order_date) AS DATE) AS order_month
"""

MONTHLY_SALES_TREND = f"""
    WITH months AS (
        SELECT {_MONTH_GROUP}, count(*) AS positions,
            coalesce(sum({number("sales")}), 0) AS total_sales
        FROM {LATEST_FEED_ROWS} WHERE order_date IS NOT NULL GROUP BY 1, 2
    )
    SELECT m.*, p.total_sales AS previous_month_sales,
        sum(m.total_sales) OVER (
            PARTITION BY m.category, year(m.order_month) ORDER BY m.order_month
        ) AS year_to_date_sales
    FROM months m LEFT JOIN months p
        ON p.category IS NOT DISTINCT FROM m.category
        AND p.order_month = m.order_month - INTERVAL 1 MONTH
"""

# The exact counts that `approx_category_orders` estimates.
EXACT_CATEGORY_REACH = f"""
    SELECT category, order_month, count(*) AS staged_rows,
        count(DISTINCT {fold("order_id")}) AS orders,
        count(DISTINCT {fold("customer_id")}) AS customers
    FROM (SELECT {_MONTH_GROUP}, order_id, customer_id FROM order_feed WHERE order_date IS NOT NULL)
    GROUP BY GROUPING SETS ((category, order_month), (category))
"""

VAULT_LOOKUP_STORE = f"""
    WITH reached AS (
        SELECT 'customer' AS kind, customer_id AS business_key, link_order_product_id
        FROM hub_customer
        JOIN link_order_customer USING (hub_customer_id)
        JOIN link_order_product USING (hub_order_id)
        WHERE customer_id IN ('CU-000000000', 'CU-000000001')
        UNION
        SELECT 'product', product_id, link_order_product_id
        FROM hub_product JOIN link_order_product USING (hub_product_id)
        WHERE product_id IN ('PR-000000000', 'PR-000000001')
        UNION
        SELECT 'order', order_id, link_order_product_id
        FROM hub_order JOIN link_order_product USING (hub_order_id)
        WHERE order_id = 'SO-000000000'
    )
    SELECT kind, business_key, link_order_product_id, row_id, order_id, product_id, ship_mode,
        product_name, sales, profit
    FROM reached
    JOIN {distinct_rows_sql("link_order_product")} USING (link_order_product_id)
    LEFT JOIN {distinct_rows_sql("hub_order")} USING (hub_order_id)
    LEFT JOIN {distinct_rows_sql("hub_product")} USING (hub_product_id)
    LEFT JOIN {latest_version_sql("sat_order")} USING (hub_order_id)
    LEFT JOIN {latest_version_sql("sat_product")} USING (hub_product_id)
    LEFT JOIN {latest_version_sql("sat_order_product")} USING (link_order_product_id)
"""
