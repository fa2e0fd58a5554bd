"""Schemas for the three inputs: order lines, their change feed, and landed files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    raise_error,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 4)
# For amounts that arrive as strings or floats and have no declared precision.
WIDE_MONEY = DecimalType(38, 18)

# (column name, data type, CSV header) for each raw column.
_RAW_FIELDS = (
    ("row_id", LongType(), "Row ID"),
    ("order_id", StringType(), "Order ID"),
    ("order_date", StringType(), "Order Date"),
    ("ship_date", StringType(), "Ship Date"),
    ("ship_mode", StringType(), "Ship Mode"),
    ("customer_id", StringType(), "Customer ID"),
    ("customer_name", StringType(), "Customer Name"),
    ("segment", StringType(), "Segment"),
    ("country", StringType(), "Country"),
    ("region", StringType(), "Region"),
    ("state", StringType(), "State"),
    ("city", StringType(), "City"),
    ("postal_code", StringType(), "Postal Code"),
    ("category", StringType(), "Category"),
    ("sub_category", StringType(), "Sub-Category"),
    ("product_id", StringType(), "Product ID"),
    ("product_name", StringType(), "Product Name"),
    ("sales", MONEY, "Sales"),
    ("quantity", IntegerType(), "Quantity"),
    ("discount", MONEY, "Discount"),
    ("profit", MONEY, "Profit"),
)

RAW_LINE_SCHEMA = StructType(
    [StructField(name, dtype) for name, dtype, _ in _RAW_FIELDS]
)
RAW_COLUMNS = tuple(RAW_LINE_SCHEMA.names)
CSV_HEADERS = {name: header for name, _, header in _RAW_FIELDS}
OPTIONAL_COLUMNS = (
    "ship_mode",
    "country",
    "state",
    "city",
    "postal_code",
    "product_name",
)
REQUIRED_COLUMNS = tuple(name for name in RAW_COLUMNS if name not in OPTIONAL_COLUMNS)
DATE_COLUMNS = ("order_date", "ship_date")
MEASURES = ("sales", "quantity", "discount", "profit")
TEXT_COLUMNS = tuple(
    name
    for name, dtype, _ in _RAW_FIELDS
    if dtype == StringType() and name not in DATE_COLUMNS
)

# Display header overrides for columns that don't follow the default capitalisation rule.
_TITLES = CSV_HEADERS | {
    "order_year": "Order Year",
    "order_month": "Order Month",
    "order_yearmonth": "Order YearMonth",
    "ship_days": "Ship Days",
}
_TITLE_WORDS = {"3m": "3M", "rfm": "RFM", "rollavg": "RollAvg", "yoy": "YoY"}

LINE_CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("change_type", StringType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *RAW_LINE_SCHEMA.fields,
    ]
)

ORDER_FILE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("content", BinaryType()),
    ]
)


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str] = REQUIRED_COLUMNS) -> None:
    """Fail fast if required columns are missing, listing all of them in the error."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"Input lacks required columns: {', '.join(missing)}")


def conform_to_schema(raw_lines: DataFrame) -> DataFrame:
    """Validate required columns and cast text and measure columns to their expected types.

    Decimal amounts keep their precision; other amounts are cast to ``WIDE_MONEY``. Non-numeric and
    non-finite measures become null. A number that overflows its target type fails the job.
    """
    require_columns(raw_lines)
    casts = {}
    for name in set(raw_lines.columns).intersection([*TEXT_COLUMNS, *MEASURES]):
        source_type = raw_lines.schema[name].dataType
        target_type = RAW_LINE_SCHEMA[name].dataType
        if target_type == MONEY:
            target_type = (
                source_type if isinstance(source_type, DecimalType) else WIDE_MONEY
            )
        if source_type != target_type:
            is_finite = F.abs(col(name).cast("string").try_cast("double")) < float(
                "inf"
            )
            overflow_error = raise_error(
                f"A value of {name} does not fit {target_type.simpleString()}"
            )
            casts[name] = coalesce(
                col(name).try_cast(target_type), when(is_finite, overflow_error)
            )
    return raw_lines.withColumns(casts)


def select_known_columns(df: DataFrame, column_order: Iterable[str]) -> DataFrame:
    """Select columns in the given order, skipping missing columns and dropping unlisted ones."""
    existing_columns = set(df.columns)
    return df.select(*[name for name in column_order if name in existing_columns])


def columns_of_type(df: DataFrame, *dtypes: type[DataType]) -> list[str]:
    """Return the names of columns matching any of the given data types."""
    return [field.name for field in df.schema if isinstance(field.dataType, dtypes)]


def downcast_money(stored_df: DataFrame) -> DataFrame:
    """Downcast decimals to ``MONEY``, which is several times faster, if every cast is lossless."""
    casts = {c: col(c).try_cast(MONEY) for c in columns_of_type(stored_df, DecimalType)}
    is_lossy = array_contains(
        array(*[~col(c).eqNullSafe(v) for c, v in casts.items()]), True
    )
    return (
        stored_df
        if stored_df.filter(is_lossy).count()
        else stored_df.withColumns(casts)
    )


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for downstream consumers. Apply after all aggregation."""
    decimal_columns = columns_of_type(df, DecimalType)
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def title(name: str) -> str:
    """Return a column's display header for spreadsheets and dashboards, e.g. ``Sales_YoY_Growth``.

    Cohort matrix month columns use just the month offset as their header.
    """
    if name.removeprefix("m").isdecimal():
        return name.removeprefix("m")
    words = [_TITLE_WORDS.get(word, word.capitalize()) for word in name.split("_")]
    return _TITLES.get(name, "_".join(words))
