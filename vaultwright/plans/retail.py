"""The retail vault (three hubs, two links, five satellites) and load plans for its two sources."""

from __future__ import annotations

from pyspark.sql.types import LongType

from vaultwright.plans.load_plan import LoadPlan
from vaultwright.plans.model import Attribute, Hub, Link, Satellite
from vaultwright.sources.staging import MEASURE_TYPES

HUB_CUSTOMER = Hub(
    "hub_customer", Attribute("customer_id", max_length=255), "Customers"
)
HUB_PRODUCT = Hub("hub_product", Attribute("product_id", max_length=100), "Products")
HUB_ORDER = Hub("hub_order", Attribute("order_id", max_length=50), "Orders")

LINK_ORDER_CUSTOMER = Link(
    "link_order_customer",
    (HUB_ORDER, HUB_CUSTOMER),
    description="Who placed each order",
)
LINK_ORDER_PRODUCT = Link(
    "link_order_product",
    (HUB_ORDER, HUB_PRODUCT),
    (Attribute("row_id", LongType()),),
    "The positions of each order",
)

SAT_CUSTOMER = Satellite(
    "sat_customer",
    HUB_CUSTOMER,
    (Attribute("customer_name", max_length=255), Attribute("segment", max_length=50)),
    "Name and segment of a customer over time",
)
SAT_CUSTOMER_LOCATION = Satellite(
    "sat_customer_location",
    HUB_CUSTOMER,
    (
        Attribute("country", max_length=100),
        Attribute("region", max_length=50),
        Attribute("state", max_length=50),
        Attribute("city", max_length=100),
        Attribute("postal_code", max_length=20),
    ),
    "Location of a customer over time, kept apart because it changes at its own pace",
)
SAT_PRODUCT = Satellite(
    "sat_product",
    HUB_PRODUCT,
    (
        Attribute("product_name", max_length=500),
        Attribute("category", max_length=100),
        Attribute("sub_category", max_length=100),
    ),
    "Name and classification of a product over time",
)
SAT_ORDER = Satellite(
    "sat_order",
    HUB_ORDER,
    (Attribute("ship_mode", max_length=50),),
    "Ship mode of an order over time",
)
SAT_ORDER_PRODUCT = Satellite(
    "sat_order_product",
    LINK_ORDER_PRODUCT,
    tuple(Attribute(name, data_type) for name, data_type in MEASURE_TYPES.items()),
    "Sales measures of an order position and their corrections",
)

HUBS = (HUB_CUSTOMER, HUB_PRODUCT, HUB_ORDER)
LINKS = (LINK_ORDER_CUSTOMER, LINK_ORDER_PRODUCT)
SATELLITES = (
    SAT_CUSTOMER,
    SAT_CUSTOMER_LOCATION,
    SAT_PRODUCT,
    SAT_ORDER,
    SAT_ORDER_PRODUCT,
)
TABLES = HUBS + LINKS + SATELLITES

FEED_PLAN = LoadPlan("order_feed", TABLES, sequence="row_id")

# The extract has no IDs, so its business keys are attributes concatenated with "|". A null postal
# code becomes the string "NULL"; any other null component makes the whole key null.
POSTAL_CODE_SQL = "coalesce(CAST(postal_code AS STRING), 'NULL')"
CUSTOMER_KEY = (
    f"concat(segment, '|', country, '|', city, '|', state, '|', {POSTAL_CODE_SQL})"
)
PRODUCT_KEY = "concat(category, '|', sub_category)"
ORDER_KEY = f"concat(ship_mode, '|', city, '|', {POSTAL_CODE_SQL})"

EXTRACT_PLAN = LoadPlan(
    "sales_extract",
    TABLES,
    columns={
        "customer_id": CUSTOMER_KEY,
        "product_id": PRODUCT_KEY,
        "order_id": ORDER_KEY,
        "customer_name": "segment",
        "product_name": "sub_category",
    },
    prefer={
        SAT_CUSTOMER.name: (CUSTOMER_KEY, "segment"),
        SAT_CUSTOMER_LOCATION.name: (
            CUSTOMER_KEY,
            "region",
            "country",
            "state",
            "city",
        ),
        SAT_PRODUCT.name: (PRODUCT_KEY, "category"),
        SAT_ORDER.name: (ORDER_KEY, "ship_mode"),
    },
    # In extract vaults, the `hash_diff` input has no delimiter and is null if any value is null.
    # `quality.conflicts.find_fingerprint_collisions` reports the changes this leaves undetected.
    fingerprints={
        SAT_CUSTOMER.name: ("segment",),
        SAT_CUSTOMER_LOCATION.name: (
            f"concat(country, region, state, city, {POSTAL_CODE_SQL})",
        ),
        SAT_PRODUCT.name: ("concat(category, sub_category)",),
        SAT_ORDER_PRODUCT.name: ("concat(sales, quantity, discount, profit)",),
    },
)
