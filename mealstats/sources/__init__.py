"""Table schemas, validated readers and loaders for the restaurant tables."""

from mealstats.sources.schemas import DIMENSION_KEYS, SCHEMAS
from mealstats.sources.tables import (
    DeliveryTables,
    LoyaltyTables,
    SchemaMismatch,
    check_schema,
    delivery_tables,
    loyalty_tables,
    read_table,
    table_path,
)

__all__ = [
    "DIMENSION_KEYS",
    "SCHEMAS",
    "DeliveryTables",
    "LoyaltyTables",
    "SchemaMismatch",
    "check_schema",
    "delivery_tables",
    "loyalty_tables",
    "read_table",
    "table_path",
]
