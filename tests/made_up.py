"""Test data builders. All data, including malformed values and contact details, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import (
    LINE_COLUMNS,
    ORDER_COLUMNS,
    change_feed_schema,
    string_schema,
)
from tillhouse.sources.lake import get_export_name

SCHEMAS = {
    "order": string_schema(ORDER_COLUMNS),
    "order_item": string_schema(LINE_COLUMNS),
    "product": string_schema("product_id product_name category description".split()),
    "customer": string_schema(
        "customer_id customer_name email phone signup_date".split()
    ),
    "address": string_schema(
        "address_id customer_id street city postal_code country".split()
    ),
    "payment": string_schema(
        "payment_id payment_method_id order_id amount success".split()
    ),
    "payment_method": string_schema(
        "payment_method_id customer_id payment_method is_default is_active".split()
    ),
    "order_status_lookup": string_schema(["order_status_lookup_id", "order_status"]),
    "order_item_status_lookup": string_schema(
        ["order_item_status_lookup_id", "order_item_status"]
    ),
    "order_change": change_feed_schema(ORDER_COLUMNS),
    "order_item_change": change_feed_schema(LINE_COLUMNS),
    "order_csv_line": "line_id bigint, file_name string, line_no bigint, line_text string",
}

_LINE_STATUS_LABELS = ("New", "Picked", "Packed", "Sent", "Canceled", "Arrived")
LOOKUP_ROWS = {
    "order_status_lookup": [("1", "Open"), ("2", "Canceled"), ("3", "Done")],
    "order_item_status_lookup": [
        (str(n), label) for n, label in enumerate(_LINE_STATUS_LABELS, 1)
    ],
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    columns = {
        name: pa.array([r[i] for r in rows], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    return pa.table(columns)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from a DDL schema or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_rows(path: Path, rows: list[tuple], table: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[table]), path)


def write_export(folder: Path, **tables: list[tuple]) -> str:
    """Write a full export. Omitted tables are empty, except lookups, which use default rows."""
    for name in SCHEMAS:
        rows = tables.get(name, LOOKUP_ROWS.get(name, []))
        write_rows(folder / f"{get_export_name(name)}.parquet", rows, name)
    return str(folder)


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a naive UTC datetime at the given offset from the export time."""
    return datetime(2024, 1, 15) + timedelta(hours=hours, **timedelta_kwargs)


def order(
    order_id, status="1", amount="10", when="2023-12-05 10:00:00", customer="c"
) -> tuple:
    return (order_id, customer, "a", status, amount, "USD", when)


def make_order_line(
    line_id, order_id="1", product="p", quantity="1", status="1"
) -> tuple:
    return (line_id, order_id, product, quantity, "2.50", status)


def make_change(change_id: int, op: str, when: datetime, row: tuple) -> tuple:
    values = row if op != "D" else (row[0], *[None] * (len(row) - 1))
    return (change_id, op, when.replace(tzinfo=timezone.utc), when, *values)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with frequent nulls, duplicates, ties and boundary values."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def with_noise(typical, *edge_cases):
        return typical if rng.random() < 0.8 else pick(None, *edge_cases)

    def random_key(max_id):
        return with_noise(
            str(rng.randint(1, max_id)), "1", "1", "01", "2 ", "", "é", "99999999999"
        )

    def random_amount():
        typical = pick("5", "10.00", "20", "2.50", "7.5")
        return with_noise(
            typical,
            "0",
            "-10",
            "1.005",
            "-0.125",
            " 1E+1\t",
            "4,50",
            "$4",
            "",
            ".5",
            "3.",
        )

    def random_timestamp():
        day = pick(
            "2023-12-31",
            "2023-12-24",
            "2023-11-30",
            "2023-10-17",
            "2023-01-01",
            "2021-01-01",
        )
        typical = f"{day} {pick('00', '00', '23')}:{pick('00', '15', '30', '59')}:00"
        return with_noise(
            typical,
            f"{day}T23:30:00-05:00",
            f" {day}T00:10:00.25+01:00 ",
            day,
            f"{day} 25:61:00",
            "2023-02-30",
            "12/7/2023",
            "2024-01-15",
            "2024-01-14 23:59:59",
            "2099-12-31 00:00:00",
            "1969-12-31 23:59:59",
        )

    def random_bool():
        return with_noise(pick("true", "true", "false"), " TRUE ", "False", "yes", "")

    def random_order(max_id=70):
        status = with_noise(
            pick("1", "2", "3", "3"), "02", "2.7", " 3", "9", "-2", "open", ""
        )
        currency = with_noise(pick("USD", "EUR"), "usd ", "", "US", "EURO")
        return (
            random_key(max_id),
            random_key(12),
            random_key(12),
            status,
            random_amount(),
            currency,
            random_timestamp(),
        )

    def random_order_line(max_id, max_order_id):
        quantity = with_noise(
            pick("1", "2", "3"), "0", "-1", "0.5", "2.25", "two", "1e1"
        )
        status = with_noise(
            pick("1", "2", "3", "4", "4", "5", "6"), "04", "5.0", "7", "?"
        )
        return (
            random_key(max_id),
            random_key(max_order_id),
            random_key(pick(4, 4, 25)),
            quantity,
            random_amount(),
            status,
        )

    def random_product():
        name = with_noise(
            pick("Cup", "Pan"),
            ' 12" pot, S\\M ',
            "",
            "end\\",
            "two\nlines",
            "\U0001f381",
        )
        return (
            random_key(30),
            name,
            with_noise(pick("Kitchen", "Garden"), ""),
            pick("soup pot", "rake", None),
        )

    def random_customer():
        email = with_noise(
            f"user{rng.randint(1, 40)}@shop.invalid", " USER1@shop.invalid", " ", "555"
        )
        phone = with_noise(f"+0 {rng.randint(1, 40)}", "555", "(0) 1", "none")
        return (random_key(30), pick("Ann", "Bo", None), email, phone, "2020-01-01")

    def random_address():
        city = pick("Ulm", " ulm", "Aš", None)
        country = pick("DE", "cz", None)
        return (random_key(12), random_key(12), "1 Way", city, "007", country)

    def generate_rows(count, row_factory):
        rows = [row_factory() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 6)

    def generate_change_feed(count, row_factory):
        """Generate change feed rows. Unlike in an export, the primary key is never null."""
        change_ids = iter(rng.sample(range(1, count + 1), count))

        def random_change():
            changed_at = at(
                pick(0, 1, 6, 48, 49, 100),
                minutes=pick(0, 0, -1),
                microseconds=pick(0, 0, 1),
            )
            primary_key, *values = row_factory()
            row = make_change(
                next(change_ids),
                pick("I", "I", "U", "U", "D"),
                changed_at,
                (primary_key or "", *values),
            )
            return (
                *row[:3],
                changed_at + timedelta(seconds=pick(-5, 1, 3600, 3601, 400_000)),
                *row[4:],
            )

        return generate_rows(count, random_change)

    def generate_csv_lines():
        headers = {
            "plain.csv": ",".join(ORDER_COLUMNS),
            "with mark+%.csv": '\ufefforder_date,"order_id",note,status,order_amount',
            "no id.csv": "Order_id,status",
            "only header.csv": "order_id",
        }
        fields = ("7", "", '""', " 3", '"1,5"', r'"say \"hi\", ok"', "2023-12-01", "2")
        for file_name, header in headers.items():
            yield file_name, 1, header
            for line_no in range(2, 2 if file_name.startswith("only") else 30):
                num_fields = header.count(",") + pick(0, 1, 1, 1, 2)
                text = ",".join(pick(*fields) for _ in range(num_fields))
                yield file_name, line_no, pick(
                    text, text, text, "", "  ", header.lstrip("\ufeff")
                )

    return {
        "order": generate_rows(110, random_order),
        "order_item": generate_rows(520, lambda: random_order_line(900, 75)),
        "product": generate_rows(30, random_product),
        "customer": generate_rows(36, random_customer),
        "address": generate_rows(18, random_address),
        "payment": generate_rows(
            200,
            lambda: (
                random_key(300),
                random_key(5),
                random_key(pick(5, 80)),
                random_amount(),
                random_bool(),
            ),
        ),
        "payment_method": generate_rows(
            30,
            lambda: (
                random_key(20),
                random_key(8),
                pick("alpha", " Beta ", None),
                random_bool(),
                random_bool(),
            ),
        ),
        "order_change": generate_change_feed(70, lambda: random_order(pick(15, 90))),
        "order_item_change": generate_change_feed(
            240, lambda: random_order_line(60, 25)
        ),
        "order_csv_line": [
            (index, *row) for index, row in enumerate(generate_csv_lines())
        ],
    }
