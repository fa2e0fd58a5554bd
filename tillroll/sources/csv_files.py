"""Readers for Latin-1 CSV files whose headers differ from file to file.

Spark's CSV reader applies one column order to all files in a scan and cannot distinguish missing
fields from extra ones. Files are therefore loaded as rows of ``schema.ORDER_FILE_SCHEMA`` and
parsed with column expressions, each against its own header. Each file must fit in a task's memory;
use ``scan_records`` for larger files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, NumericType

from tillroll.functions.measures import total
from tillroll.plans.staging import stage
from tillroll.schema import (
    CSV_HEADERS,
    MONEY,
    OPTIONAL_COLUMNS,
    RAW_COLUMNS,
    RAW_LINE_SCHEMA,
    REQUIRED_COLUMNS,
    WIDE_MONEY,
    MissingColumnsError,
)
from tillroll.sources import csv_lines
from tillroll.sources.pacing import rate_limited_reader

ACCEPTED = "accepted"
REJECTED = "rejected"
EMPTY = "empty"
ENCODING = "ISO-8859-1"

# Strings that spreadsheets and statistics tools write for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# An opening quote must start a field and be closed either on the same line or later at the end of
# a field. This stops a stray quote from consuming all records up to the next quoted field.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"\n]++|"")*+(?:"|(?:[^"]++|"")*+"(?=,|\r?\n))'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf'\G((?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n))*+)\r?\n'
_HEADER_LINE = r"\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"
_WHOLE_NUMBER = r"\A-?[0-9]+\z"
_DECIMAL_NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing directory into a DataFrame with one row per file."""
    return _as_order_files(spark.read.format("binaryFile").load(path))


def stream_landing_folder(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they arrive, with the same schema as ``read_landing_folder``."""
    reader = (
        rate_limited_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return _as_order_files(reader.load(path))


def file_header_check(files_df: DataFrame) -> DataFrame:
    """Validate each file's header and return its status and any missing or unknown columns."""
    return _with_header(files_df).select(
        "file_id",
        "status",
        size("names").alias("header_fields"),
        _listed(_missing_headers(REQUIRED_COLUMNS)).alias("missing_required"),
        _listed(_missing_headers(OPTIONAL_COLUMNS)).alias("missing_optional"),
        _listed(array_except("names", _header_names(RAW_COLUMNS))).alias(
            "unknown_names"
        ),
    )


def split_records(files_df: DataFrame) -> DataFrame:
    """Split accepted files into one row per record. Other files get one row with null ``record``.

    Only record boundary detection runs per file. Records are then repartitioned evenly so that a
    very large file is not parsed by a single task.
    """
    status = col("status")
    records = _records(regexp_replace("text", _HEADER_LINE, ""))
    header_error = concat(
        lit("header lacks "), _listed(_missing_headers(REQUIRED_COLUMNS))
    )
    reason = when(status == EMPTY, "no header").when(status == REJECTED, header_error)
    return (
        _with_header(files_df)
        .select(
            "file_id",
            "file_name",
            status,
            reason.alias("reason"),
            *_layout("names"),
            "text",
        )
        .select(
            "*",
            posexplode_outer(when(status == ACCEPTED, records)).alias("pos", "record"),
        )
        .withColumn("record_no", col("pos") + 1)
        .drop("text", "pos")
        .repartition("file_id", "record_no")
        .withColumn("fields", _split_fields(col("record")))
    )


def scan_records(spark: SparkSession, path: str, encoding: str = ENCODING) -> DataFrame:
    """Read files of any size in parallel splits, using the same rules as ``split_records``.

    Records are not numbered. Raise ``MissingColumnsError`` if a header lacks a required column.
    """
    lines_df = csv_lines.read_lines(spark, path, encoding)
    ranges_df = stage(csv_lines.summarise_ranges(lines_df))
    names = _split_fields(regexp_replace("header", r"\r\z", "")).alias("names")
    missing_df = (
        ranges_df.select(names)
        .select(explode(_missing_headers(REQUIRED_COLUMNS)))
        .distinct()
    )
    if missing := sorted(name for (name,) in missing_df.collect()):
        raise MissingColumnsError(f"A header in {path} lacks: {', '.join(missing)}")
    layouts_df = ranges_df.select("*", names).withColumn(
        "header", struct(*_layout("names"))
    )
    records_df = csv_lines.reassemble_records(lines_df, layouts_df).select(
        xxhash64("file_name").alias("file_id"),
        "file_name",
        lit(ACCEPTED).alias("status"),
        lit(None).cast("string").alias("reason"),
        "header.*",
        lit(None).cast("int").alias("record_no"),
        explode(_records(col("text"))).alias("record"),
    )
    return records_df.withColumn("fields", _split_fields(col("record")))


def parse_records(
    records_df: DataFrame, amount_type: DataType = WIDE_MONEY
) -> DataFrame:
    """Map each record's fields to the raw columns by header name and cast them.

    ``readable`` is null for file-level rows. An unreadable record gets a ``reason`` and keeps its
    ``record`` text. Short records are padded with nulls. Numeric overflow makes a record
    unreadable. Sales, discount and profit are cast to ``amount_type``.
    """

    def get_field(position: Column) -> Column:
        text = get("fields", position)
        return when(~text.isin(*NULL_MARKERS), text)

    typed_cols, errors = [], []
    for index, field in enumerate(RAW_LINE_SCHEMA):
        value = text = col("texts")[index]
        if isinstance(field.dataType, NumericType):
            is_amount = field.dataType == MONEY
            value = text.try_cast(amount_type if is_amount else field.dataType)
            is_well_formed = text.rlike(_DECIMAL_NUMBER if is_amount else _WHOLE_NUMBER)
            cast_failed = text.isNotNull() & isnull(field.name)
            format_error = when(~is_well_formed, f"malformed number in {field.name}")
            errors.append(
                format_error.when(cast_failed, f"number too large in {field.name}")
            )
        typed_cols.append(value.alias(field.name))

    length_error = when(
        size("fields") > col("header_fields"), "more fields than the header"
    )
    reason = coalesce("reason", length_error, *errors).alias("reason")
    return (
        records_df.withColumn("texts", transform("places", get_field))
        .select("*", *typed_cols)
        .select(
            "file_id",
            "file_name",
            "status",
            "record_no",
            "record",
            reason,
            *RAW_COLUMNS,
        )
        .withColumn("readable", when(isnotnull("record"), isnull("reason")))
        .withColumn("record", when(~col("readable"), col("record")))
    )


def readable_records(parsed_df: DataFrame) -> DataFrame:
    """Return the raw order lines that ``parse_records`` parsed successfully, with ``file_id``."""
    return parsed_df.filter("readable").select("file_id", *RAW_COLUMNS)


def get_rejections(parsed_df: DataFrame) -> DataFrame:
    """Return rejected files and records with their rejection reasons."""
    rejected_df = parsed_df.dropna(subset="reason")
    return rejected_df.select("file_id", "file_name", "record_no", "reason", "record")


def build_file_ledger(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status, readable and unreadable record counts, and total sales."""
    is_readable = col("readable")
    return parsed_df.groupBy("file_id", "status").agg(
        count_if(is_readable).alias("readable_records"),
        count_if(~is_readable).alias("unreadable_records"),
        total(when(is_readable, col("sales"))).alias("sales"),
    )


def _as_order_files(binary_files_df: DataFrame) -> DataFrame:
    return binary_files_df.select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "content",
    )


def _with_header(files_df: DataFrame) -> DataFrame:
    """Add each file's decoded ``text``, the ``names`` in its header and its ``status``."""
    header = col("header")
    lacks_required = size(_missing_headers(REQUIRED_COLUMNS)) > 0
    status = (
        when(header == "", EMPTY).when(lacks_required, REJECTED).otherwise(ACCEPTED)
    )
    return (
        files_df.withColumn("text", decode("content", ENCODING))
        .withColumn("header", regexp_extract("text", _HEADER_LINE, 1))
        .withColumn(
            "names", when(header == "", array()).otherwise(_split_fields(header))
        )
        .withColumn("status", status)
    )


def _header_names(columns: tuple[str, ...]) -> Column:
    return lit([CSV_HEADERS[name] for name in columns])


def _missing_headers(columns: tuple[str, ...]) -> Column:
    return array_except(_header_names(columns), "names")


def _listed(names: Column) -> Column:
    return when(col("status") == EMPTY, "").otherwise(
        array_join(sort_array(names), "|")
    )


def _layout(names: Column | str) -> list[Column]:
    """Return the header's field count and each raw column's zero-based index (-1 if missing)."""
    positions = transform(
        _header_names(RAW_COLUMNS), lambda name: array_position(names, name) - 1
    )
    return [
        size(names).alias("header_fields"),
        positions.cast("array<int>").alias("places"),
    ]


def _records(text: Column) -> Column:
    return array_remove(
        regexp_extract_all(concat(text, lit("\n")), lit(_RECORD), 1), ""
    )


def _split_fields(record: Column) -> Column:
    fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    unquoted = transform(fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    inner = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
