"""Star schema table definitions, and a warehouse that stores them as Parquet in one directory."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cleanmart.functions.values import ColumnOrName, encode_values
from cleanmart.sources.datasets import INTEGRATED_ORDERS, SCHEMAS
from cleanmart.sources.tables import ParquetTable, literal_table

# The sales channels ("sucursal"): their keys by order origin, and their display names.
CHANNEL_IDS = {"WEB": 1, "CATALOG": 2}
CHANNEL_NAMES = {1: "Web", 2: "Catálogo"}
UNKNOWN_CHANNEL_ID = 0

# Natural key of an order line. Unlike row position, it stays stable across loads as feeds grow.
ORDER_LINE_KEY = ["sucursal_id", "source_id"]


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's columns and constraints."""

    name: str
    columns: str
    key: str
    max_lengths: dict[str, int] = field(default_factory=dict)
    parents: dict[str, TableSpec] = field(default_factory=dict)
    indexed: tuple[str, ...] = ()
    partitions: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType.fromDDL(self.columns)


DIM_DATE = TableSpec(
    "dim_date",
    SCHEMAS["dw_dates"],
    key="date_id",
    max_lengths={"month_name": 20, "month_short": 3, "day_name": 20},
)
DIM_PRODUCTS = TableSpec(
    "dim_products",
    SCHEMAS["dw_products"],
    key="product_id",
    max_lengths={"product_id": 50, "category": 50, "description": 255, "supplier": 100},
)
DIM_CUSTOMERS = TableSpec(
    "dim_customers",
    SCHEMAS["dw_customers"],
    key="customer_id",
    max_lengths={"customer_name": 255},
)
DIM_CHANNEL = TableSpec(
    "dim_sucursal",
    "sucursal_id int, sucursal_name string",
    key="sucursal_id",
    max_lengths={"sucursal_name": 50},
)
FACT_ORDERS = TableSpec(
    "fact_orders",
    f"{SCHEMAS['dw_facts']}, load_id bigint",
    key="id",
    max_lengths={"product_pcode": 50},
    parents={
        "product_pcode": DIM_PRODUCTS,
        "date_id": DIM_DATE,
        "sucursal_id": DIM_CHANNEL,
        "customer_id": DIM_CUSTOMERS,
    },
    indexed=("date_id", "product_pcode"),
    partitions={
        "channel": "sucursal_id",
        "order_year": "date_id div 10000 - int(date_id % 10000 < 0)",
    },
)
REJECTED_ORDERS = TableSpec(
    "rejected_orders", f"{INTEGRATED_ORDERS}, reject_reason string", key="id"
)
QUARANTINED_FACTS = TableSpec(
    "quarantined_facts", f"{FACT_ORDERS.columns}, reason string", key="id"
)

DIMENSIONS = (DIM_DATE, DIM_PRODUCTS, DIM_CUSTOMERS, DIM_CHANNEL)
STAR_SCHEMA_TABLES = (*DIMENSIONS, FACT_ORDERS)


@dataclass(frozen=True)
class Warehouse:
    """A warehouse root directory with one subdirectory per table."""

    spark: SparkSession
    path: str

    def table(self, spec: TableSpec) -> ParquetTable:
        """Return a handle to a table, which need not exist yet."""
        path = f"{self.path}/{spec.name}"
        return ParquetTable(
            self.spark, path, spec.schema, spec.indexed, spec.partitions
        )

    def read(self, spec: TableSpec, where: Column | None = None) -> DataFrame:
        """Read a table. A missing table is treated as empty; other read errors are raised."""
        return self.table(spec).read(where)


def get_channel_id(origin: ColumnOrName) -> Column:
    """Map an order's origin to its channel key."""
    return encode_values(origin, CHANNEL_IDS, default=UNKNOWN_CHANNEL_ID)


def build_dim_channel(spark: SparkSession) -> DataFrame:
    """Build the channel dimension."""
    return literal_table(spark, CHANNEL_NAMES.items(), DIM_CHANNEL.columns)
