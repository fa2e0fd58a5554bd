"""Test data builders for order lines, changes and files. All values and defects are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.operators.cleaning import clean_orders
from tillroll.schema import (
    CSV_HEADERS,
    LINE_CHANGE_SCHEMA,
    ORDER_FILE_SCHEMA,
    RAW_COLUMNS,
    RAW_LINE_SCHEMA,
)

SCHEMAS = {
    "order_lines": RAW_LINE_SCHEMA,
    "order_line_changes": LINE_CHANGE_SCHEMA,
    "order_files": ORDER_FILE_SCHEMA,
}
FEED_START = datetime(2025, 1, 1)

_DEFAULT_LINE = {
    "row_id": 1,
    "order_id": "O1",
    "order_date": "1/5/2020",
    "ship_date": "1/9/2020",
    "ship_mode": "Ground",
    "customer_id": "A",
    "customer_name": "Ann",
    "segment": "Private",
    "country": "Nowhere",
    "region": "West",
    "state": "Upland",
    "city": "Milltown",
    "postal_code": "01040",
    "category": "Tech",
    "sub_category": "Lamps",
    "product_id": "P1",
    "product_name": "Lamp",
    "sales": 100,
    "quantity": 1,
    "discount": 0,
    "profit": 20,
}


def line(**values) -> dict:
    """Build a raw order line, using defaults for unspecified columns."""
    row = _DEFAULT_LINE | values
    for name in ("sales", "discount", "profit"):
        row[name] = None if row[name] is None else Decimal(str(row[name]))
    return row


def change(
    change_id: int,
    change_type: str,
    changed_hour: float,
    received_hour: float,
    **values,
) -> dict:
    """Build a change record with event and arrival times given in hours after ``FEED_START``."""
    tombstone = dict.fromkeys(RAW_COLUMNS) | {"row_id": values["row_id"]}
    return {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": FEED_START + timedelta(hours=changed_hour),
        "received_at": FEED_START + timedelta(hours=received_hour),
        **(tombstone if change_type == "delete" else line(**values)),
    }


def csv_bytes(rows, columns=RAW_COLUMNS, **dialect) -> bytes:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow([CSV_HEADERS.get(name, name) for name in columns])
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue().encode("latin-1", "replace")


def deliveries(*contents: bytes) -> list[dict]:
    return [
        {
            "file_id": n,
            "file_name": "orders.csv",
            "landed_at": FEED_START,
            "content": content,
        }
        for n, content in enumerate(contents, start=1)
    ]


def arrow(rows, table_name: str = "order_lines") -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def create_table_df(spark, rows, table_name: str = "order_lines"):
    return spark.createDataFrame(arrow(rows, table_name), SCHEMAS[table_name])


def cleaned(spark, rows):
    return clean_orders(create_table_df(spark, rows))


def write_tables(folder: Path, **tables) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(arrow(tables.get(name, []), name), folder / f"{name}.parquet")
    return str(folder)


def make_sample_lines() -> list[dict]:
    """Build order lines for five customers over four months, few enough to verify by hand."""
    columns = (
        "order_id order_date customer_id region category sales discount profit".split()
    )
    rows = [
        ("O1", "1/5/2020", "A", "West", "Tech", 100, 0, 20),
        ("O1", "1/5/2020", "A", "West", "Home", 50, 0.2, -75),
        ("O2", "1/20/2020", "B", "East", "Tech", 200, 0, 50),
        ("O3", "2/10/2020", "A", "West", "Tech", 300, 0.1, 30),
        ("O4", "2/15/2020", "C", "East", "Home", 0, 0, -5),
        ("O5", "3/1/2020", "D", "West", "Home", 80, 0, 8),
        ("O6", "4/2/2020", "C", "East", "Tech", 120, 0, 12),
        ("O7", "4/20/2020", "E", "West", "Home", 40, 0, 10),
        ("O8", "4/30/2020", "A", "West", "Tech", 60, 0, 6),
    ]
    return [
        line(row_id=n, **dict(zip(columns, row))) for n, row in enumerate(rows, start=1)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all three input tables with nulls, blanks, ties, duplicates and skewed keys."""
    rng = random.Random(7)
    lines = [_make_edge_case_line(rng) for _ in range(900)]
    lines += (
        rng.choices(lines, k=60) + [lines[0]] * 300 + [dict.fromkeys(RAW_COLUMNS)] * 2
    )
    lines.append(
        line(customer_id="undated", order_id="undated", order_date="soon", sales=None)
    )

    changes = []
    for change_id in range(200):
        changed_hour = rng.randrange(0, 240, 8)
        received_hour = changed_hour + rng.choice([-1, 0, 1, 1.0001, 30, 200])
        change_type = rng.choice(["insert", "insert", "update", "delete", "DELETE"])
        values = _make_edge_case_line(rng) | {"row_id": rng.randrange(-20, 50)}
        changes.append(
            change(change_id, change_type, changed_hour, received_hour, **values)
        )
    changes += rng.choices(changes, k=30)
    rng.shuffle(lines)
    rng.shuffle(changes)

    header = csv_bytes([], lineterminator="\n")
    malformed_records = (
        b"7,cut short\n\n8"
        + b"," * 21
        + b'\n$9,O9\n""\nNA,"NULL",n/a\n1.5,O9\n10,"a\r\nb"'
    )
    files = deliveries(
        csv_bytes(lines[:700]),
        csv_bytes(
            lines[600:], RAW_COLUMNS[::-1], quoting=csv.QUOTE_ALL, lineterminator="\n"
        ),
        b"\n\r\n"
        + csv_bytes(lines[:50], ["Clerk", *(c for c in RAW_COLUMNS if c != "city")]),
        csv_bytes(lines[:5], RAW_COLUMNS[:-1]),
        csv_bytes(lines[:5], delimiter=";"),
        header + malformed_records,
        header.strip(),
        b"\r\n",
        b"",
    )
    return {"order_lines": lines, "order_line_changes": changes, "order_files": files}


def _make_edge_case_line(rng: random.Random) -> dict:
    def make_skewed_key(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 0.33 else rng.randrange(cardinality)}"

    def format_date(day: date) -> str:
        return rng.choice([f"{day.month}/{day.day}/{day.year}", f"{day:%m/%d/%Y}"])

    order_date = date(2022, 11, 20) + timedelta(
        40 if rng.random() < 0.3 else rng.randrange(520)
    )
    customer_names = ["Zoë", 'a "b", c\\', "two\nlines", "NA", "𝒵"]
    row = line(
        row_id=0 if rng.random() < 0.2 else rng.randrange(900),
        order_id=make_skewed_key("O", 400),
        order_date=format_date(order_date),
        ship_date=format_date(order_date + timedelta(rng.randrange(-2, 9))),
        customer_id=make_skewed_key("C", 150),
        customer_name=rng.choices(customer_names, [90, 2, 1, 1, 1])[0],
        region=rng.choice(["West", "WEST", "East", "all", "Far.North"]),
        state=make_skewed_key("S", 4),
        city=make_skewed_key("T", 6),
        category=rng.choice(["Tech", "Home", "all"]),
        sub_category=make_skewed_key("K", 5),
        product_id=make_skewed_key("P", 40),
        product_name=rng.choice(["Lamp", "a\r\nb", "a\rb", '"', "#1", "x," * 3000]),
        sales=rng.choice([0, -20, 10, 10, 40, 64, 125, 800]),
        quantity=rng.randrange(-1, 5),
        discount=rng.choice([0, 0, 0.1, 0.25, 1]),
        profit=rng.choice([-160, -20, -5, 0, 2, 5, 8, 30]),
    )
    for name, value in row.items():
        defect_draw = rng.random()
        if defect_draw < 0.03:
            row[name] = None
        elif defect_draw < 0.06 and isinstance(value, str):
            row[name] = rng.choice(
                [f"\t{value}\xa0", f"\x1f{value}", f"{value}\n", " ", ""]
            )
    return row
