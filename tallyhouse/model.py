"""The marketplace's nine tables: schemas, primary keys, length limits and foreign keys."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
BIGINT = LongType()
DECIMAL = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

MAX_ID_LENGTH = 40
MAX_STATE_LENGTH = 2
LOWEST_SCORE, HIGHEST_SCORE = 1, 5
UNKNOWN_CATEGORY = "unknown"

# A raw record's position in its source file. Deduplication keeps the lowest for each key.
LINE_NO = "line_no"

# Each order gets a new customer_id; this column identifies the customer across orders.
CUSTOMER_UNIQUE_ID = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"


def build_schema(types: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns with the given names and types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table definition. It has a foreign key to the key column of each of its `parents`."""

    name: str
    raw_name: str
    types: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def columns_of(self, data_type: DataType) -> list[str]:
        return [name for name in self.types if self.types[name] == data_type]

    @property
    def time_columns(self) -> list[str]:
        return self.columns_of(TIMESTAMP)

    @property
    def widths(self) -> dict[str, int]:
        """The maximum length, in characters, of each string id and state code column."""
        limits = {"_id": MAX_ID_LENGTH, "_state": MAX_STATE_LENGTH}
        return {
            name: max_length
            for name, data_type in self.types.items()
            for suffix, max_length in limits.items()
            if data_type == TEXT and name.endswith(suffix)
        }

    @property
    def references(self) -> dict[str, Table]:
        """The parent table referenced by each foreign key column."""
        return {parent.key[0]: parent for parent in self.parents}

    @property
    def schema(self) -> StructType:
        return build_schema(self.types)

    @property
    def raw_schema(self) -> StructType:
        """The source schema: timestamps are strings, and keyed tables include a line number."""
        line_no_field = {LINE_NO: BIGINT} if self.key else {}
        return build_schema(
            {**line_no_field, **self.types, **dict.fromkeys(self.time_columns, TEXT)}
        )


CUSTOMERS = Table(
    "customers",
    "raw_customers",
    {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": BIGINT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    key=("customer_id",),
)

SELLERS = Table(
    "sellers",
    "raw_sellers",
    {
        "seller_id": TEXT,
        "seller_zip_code_prefix": BIGINT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
    key=("seller_id",),
)

# The source files spell two of these columns "lenght".
PRODUCTS = Table(
    "products",
    "raw_products",
    {
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_lenght": INTEGER,
        "product_description_lenght": INTEGER,
        "product_photos_qty": INTEGER,
        "product_weight_g": DECIMAL,
        "product_length_cm": DECIMAL,
        "product_height_cm": DECIMAL,
        "product_width_cm": DECIMAL,
    },
    key=("product_id",),
)

TRANSLATION = Table(
    "product_category_translation",
    "raw_category_translation",
    {"product_category_name": TEXT, "product_category_name_english": TEXT},
    key=("product_category_name",),
)

GEOLOCATION = Table(
    "geolocation",
    "raw_geolocation",
    {
        "geolocation_zip_code_prefix": BIGINT,
        "geolocation_lat": DOUBLE,
        "geolocation_lng": DOUBLE,
        "geolocation_city": TEXT,
        "geolocation_state": TEXT,
    },
)

ORDERS = Table(
    "orders",
    "raw_orders",
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIMESTAMP,
        "order_approved_at": TIMESTAMP,
        "order_delivered_carrier_date": TIMESTAMP,
        "order_delivered_customer_date": TIMESTAMP,
        "order_estimated_delivery_date": TIMESTAMP,
    },
    key=("order_id",),
    parents=(CUSTOMERS,),
)

ITEMS = Table(
    "order_items",
    "raw_order_items",
    {
        "order_id": TEXT,
        "order_item_id": INTEGER,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIMESTAMP,
        "price": DECIMAL,
        "freight_value": DECIMAL,
    },
    key=("order_id", "order_item_id"),
    parents=(ORDERS, PRODUCTS, SELLERS),
)

PAYMENTS = Table(
    "order_payments",
    "raw_order_payments",
    {
        "order_id": TEXT,
        "payment_sequential": INTEGER,
        "payment_type": TEXT,
        "payment_installments": INTEGER,
        "payment_value": DECIMAL,
    },
    key=("order_id", "payment_sequential"),
    parents=(ORDERS,),
)

REVIEWS = Table(
    "order_reviews",
    "raw_order_reviews",
    {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": INTEGER,
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        "review_creation_date": TIMESTAMP,
        "review_answer_timestamp": TIMESTAMP,
    },
    parents=(ORDERS,),
)

# In load order: a table's parents are all in earlier levels.
DEPENDENCY_LEVELS = (
    (CUSTOMERS, SELLERS, PRODUCTS, TRANSLATION, GEOLOCATION),
    (ORDERS,),
    (ITEMS, PAYMENTS, REVIEWS),
)
TABLES = tuple(table for level in DEPENDENCY_LEVELS for table in level)

# The order change feed (CDC). Each row is a full snapshot of the order after one change.
UPDATES_NAME = "order_updates"
UPDATES_SCHEMA = build_schema(
    {
        "update_id": BIGINT,
        "changed_at": TIMESTAMP,
        "received_at": TIMESTAMP,
        **ORDERS.types,
    }
)

# Raw, unparsed CSV records, one per row.
RECORDS_NAME = "csv_records"
RECORDS_SCHEMA = build_schema({LINE_NO: BIGINT, "table_name": TEXT, "csv_text": TEXT})

Opened = TypeVar("Opened")

# Temp views are session-scoped, and concurrent jobs may share a session.
_table_registry_lock = threading.RLock()


class LazyTableCache(Generic[Opened]):
    """A thread-safe cache of one value per table, each loaded once on first access.

    Opening a table may run a Spark job, so concurrent threads block on a per-table lock.
    """

    def __init__(self, open_table: Callable[[Table], Opened]):
        self._open_table = open_table
        self._opened: dict[Table, Opened] = {}
        self._locks = {table: threading.Lock() for table in TABLES}

    def __getitem__(self, table: Table) -> Opened:
        with self._locks[table]:
            if table not in self._opened:
                self._opened[table] = self._open_table(table)
            return self._opened[table]


class TableSet(LazyTableCache[DataFrame]):
    """One DataFrame per table: raw, cleaned or loaded, and optionally `bucketed` by order."""

    def __init__(
        self, open_table: Callable[[Table], DataFrame], bucketed: bool = False
    ):
        super().__init__(open_table)
        self.bucketed = bucketed

    def map(self, transform: Callable[[Table, DataFrame], DataFrame]) -> TableSet:
        """Return a new table set with `transform` applied lazily to every table."""
        return TableSet(lambda table: transform(table, self[table]), self.bucketed)

    def replace(self, table: Table, df: DataFrame) -> TableSet:
        """Return a new table set with the DataFrame for `table` replaced by `df`."""
        return TableSet(lambda key: df if key is table else self[key], self.bucketed)

    def create_views(self, tables: Iterable[Table] = TABLES) -> None:
        """Register the tables as temp views under their warehouse names."""
        dfs = {table.name: self[table] for table in tables}
        with _table_registry_lock:
            for name, df in dfs.items():
                df.createOrReplaceTempView(name)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query that references the tables by their warehouse names."""
        with _table_registry_lock:
            self.create_views()
            return self[ORDERS].sparkSession.sql(query)
