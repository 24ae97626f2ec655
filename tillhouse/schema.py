"""Table names, columns and status codes of the source order system."""

from __future__ import annotations

from collections.abc import Iterable

# The nine tables in a source export.
ENTITIES = (
    "address",
    "customer",
    "order",
    "order_item",
    "payment",
    "payment_method",
    "product",
)
LOOKUPS = ("order_status_lookup", "order_item_status_lookup")

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "address_id",
    "status",
    "order_amount",
    "currency",
    "order_date",
)
LINE_COLUMNS = (
    "order_item_id",
    "order_id",
    "product_id",
    "quantity",
    "unit_price",
    "status",
)

# Order and order line status codes, and the cancellation label used by both lookup tables.
ORDER_OPEN = 1
ORDER_CANCELED = 2
ORDER_FULFILLED = 3
LINE_OPEN_CODES = (1, 2, 3, 4)
LINE_SHIPPED = 4
LINE_CANCELED = 5
LINE_DELIVERED = 6
CANCELED_LABEL = "Canceled"

# Change data capture (CDC) operation codes, and the columns that order the changes for each key.
INSERT, DELETE = "I", "D"
CHANGE_SORT_COLUMNS = ("changed_at", "change_id")


def string_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema that types every column as a string."""
    return ", ".join(f"{name} string" for name in columns)


def change_feed_schema(columns: Iterable[str]) -> str:
    """Return the DDL schema of the change feed for a table with the given columns."""
    metadata_ddl = (
        "change_id bigint, op string, changed_at timestamp, received_at timestamp"
    )
    return f"{metadata_ddl}, {string_schema(columns)}"
