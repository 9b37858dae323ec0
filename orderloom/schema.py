"""Schemas for the order feed and the tables it is loaded into."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum


@dataclass(frozen=True)
class FeedField:
    """A field in a feed line. `width` is the maximum length of a string field, in code points."""

    name: str
    type: str
    width: int | None = None


# Feed fields in file order, with their types and widths.
FEED_FIELDS = (
    FeedField("category", "string", 50),
    FeedField("city", "string", 75),
    FeedField("country", "string", 75),
    FeedField("customer_id", "string", 25),
    FeedField("customer_name", "string", 75),
    FeedField("discount", "decimal(9,6)"),
    FeedField("market", "string", 50),
    FeedField("record_count", "int"),
    FeedField("order_date", "timestamp_ntz"),
    FeedField("order_id", "string", 50),
    FeedField("priority", "string", 50),
    FeedField("product_id", "string", 50),
    FeedField("product_name", "string", 200),
    FeedField("profit", "double"),
    FeedField("quantity", "int"),
    FeedField("region", "string", 50),
    FeedField("row_id", "bigint"),
    FeedField("sales", "double"),
    FeedField("segment", "string", 50),
    FeedField("ship_date", "timestamp_ntz"),
    FeedField("ship_mode", "string", 50),
    FeedField("ship_cost", "double"),
    FeedField("state", "string", 100),
    FeedField("subcategory", "string", 50),
    FeedField("year", "int"),
    FeedField("market2", "string", 50),
    FeedField("weeknum", "int"),
)
FEED_COLUMNS = tuple(field.name for field in FEED_FIELDS)
FEED_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in FEED_FIELDS)
HEADER_LINE = 1

# Expected source header name for each field, after normalization.
HEADER_NAMES = tuple(
    {"record_count": "记录数", "priority": "order_priority"}.get(name, name)
    for name in FEED_COLUMNS
)

CUSTOMER_KEY = ("customer_id",)
ORDER_KEY = ("order_id", "customer_id", "order_date")
PRODUCT_KEY = ("product_id", "product_name")
LINE_KEY = ORDER_KEY + PRODUCT_KEY
SHIPMENT_KEY = ("order_id", "ship_date", "ship_mode", "ship_cost")
BUSINESS_IDS = ("order_id", "customer_id", "product_id")


class VersionOrder(Enum):
    """Ordering expressions for deduplicating staged rows. The row with the highest value is the latest for its key."""

    LOAD_ORDER = "id"
    ROW_NUMBER = "struct(row_id IS NULL AS unnumbered, row_id, id)"


@dataclass(frozen=True)
class Entity:
    """A warehouse table and its mapping from staging.

    `natural_key` identifies the entity in staging and `unique_key` identifies it in the warehouse. They differ
    only for order lines, which are keyed by the surrogate keys of their order and product.
    """

    name: str
    table: str
    primary_key: str
    natural_key: tuple[str, ...]
    unique_key: tuple[str, ...]
    attributes: tuple[str, ...]
    latest: VersionOrder

    @property
    def has_surrogate(self) -> bool:
        return self.primary_key not in self.unique_key

    @property
    def key_columns(self) -> tuple[str, ...]:
        """The primary and unique key columns, all of which must be non-null."""
        return tuple(dict.fromkeys((self.primary_key, *self.unique_key)))

    @property
    def columns(self) -> tuple[str, ...]:
        """The key and attribute columns, plus the lineage columns that identify the source staging row."""
        return (*self.key_columns, *self.attributes, "file_id", "record_id")


CUSTOMERS = Entity(
    name="customers",
    table="dw_customers",
    primary_key="customer_id",
    natural_key=CUSTOMER_KEY,
    unique_key=CUSTOMER_KEY,
    attributes=("customer_name", "segment", "market"),
    latest=VersionOrder.LOAD_ORDER,
)
ORDERS = Entity(
    name="orders",
    table="dw_orders",
    primary_key="der_order_id",
    natural_key=ORDER_KEY,
    unique_key=ORDER_KEY,
    attributes=("priority", "city", "state", "country", "region"),
    latest=VersionOrder.ROW_NUMBER,
)
PRODUCTS = Entity(
    name="products",
    table="dw_products",
    primary_key="der_product_id",
    natural_key=PRODUCT_KEY,
    unique_key=PRODUCT_KEY,
    attributes=("category", "subcategory"),
    latest=VersionOrder.LOAD_ORDER,
)
ORDER_LINES = Entity(
    name="order_lines",
    table="dw_order_lines",
    primary_key="id",
    natural_key=LINE_KEY,
    unique_key=("der_order_id", "der_product_id"),
    attributes=(
        "quantity",
        "sale_amt",
        "discount",
        "profit",
        "ship_date",
        "ship_mode",
        "ship_cost",
    ),
    latest=VersionOrder.ROW_NUMBER,
)
ENTITIES = (CUSTOMERS, ORDERS, PRODUCTS, ORDER_LINES)
WAREHOUSE_TABLES = tuple(entity.table for entity in ENTITIES)

# Maximum lengths of the warehouse's string columns, in code points.
TARGET_WIDTHS = {
    "customer_id": 50,
    "customer_name": 75,
    "segment": 50,
    "market": 50,
    "order_id": 50,
    "priority": 50,
    "city": 75,
    "state": 100,
    "country": 100,
    "region": 50,
    "product_id": 50,
    "product_name": 200,
    "category": 50,
    "subcategory": 50,
    "ship_mode": 50,
}


@dataclass(frozen=True)
class ForeignKey:
    """A reference from `child` to the primary key of `parent`, using the same column name. Deletes cascade."""

    name: str
    child: Entity
    parent: Entity

    @property
    def column(self) -> str:
        return self.parent.primary_key


FOREIGN_KEYS = (
    ForeignKey("order_customer", ORDERS, CUSTOMERS),
    ForeignKey("line_order", ORDER_LINES, ORDERS),
    ForeignKey("line_product", ORDER_LINES, PRODUCTS),
)

INBOX = "feed_lines"
STAGING = "stg_orders"
FILE_REGISTRY = "load_files"
DELETE_REQUESTS = "delete_requests"
MALFORMED_LINES = "err_malformed_lines"
NULL_KEY_ROWS = "err_null_keys"
WITHDRAWN_ROWS = "withdrawn_rows"
RETIRED_PRODUCTS = "retired_products"
SET_ASIDE_LINES = "set_aside_lines"

# The staging table and the tables that staged rows are moved or copied to.
STAGED_ROW_TABLES = (STAGING, NULL_KEY_ROWS, WITHDRAWN_ROWS)

# Maps each optional companion table to the main table it is copied with.
COMPANION_TABLES = {
    RETIRED_PRODUCTS: PRODUCTS.table,
    SET_ASIDE_LINES: ORDER_LINES.table,
}

_LINEAGE = "file_id bigint, record_id bigint, insert_date timestamp_ntz"

SCHEMAS = {
    INBOX: "file_name string, line_no bigint, line_text string",
    STAGING: f"id bigint, {FEED_SCHEMA}, file_id bigint, insert_date timestamp_ntz",
    FILE_REGISTRY: "file_id bigint, file_name string, stage_table_name string, load_date timestamp_ntz",
    DELETE_REQUESTS: (
        "request_id bigint, customer_id string, der_order_id bigint, der_product_id bigint, "
        "requested_at timestamp_ntz"
    ),
    CUSTOMERS.table: f"customer_id string, customer_name string, segment string, market string, {_LINEAGE}",
    ORDERS.table: (
        "der_order_id bigint, order_id string, customer_id string, order_date timestamp_ntz, "
        f"priority string, city string, state string, country string, region string, {_LINEAGE}"
    ),
    PRODUCTS.table: (
        "der_product_id bigint, product_id string, product_name string, category string, "
        f"subcategory string, {_LINEAGE}"
    ),
    ORDER_LINES.table: (
        "id bigint, der_order_id bigint, der_product_id bigint, quantity int, sale_amt double, "
        "discount double, profit double, ship_date timestamp_ntz, ship_mode string, "
        f"ship_cost double, {_LINEAGE}"
    ),
}
