"""Split CSV files of any size into chunks of complete records, using multiple tasks per file.

A newline can be inside a quoted field only if the previous line with an unpaired quote may open a
field and the next such line may close one. Each byte range checks its own lines and gets the quote
state of surrounding ranges from a summary with one row per range. Lines are concatenated only
across ambiguous newlines, and the record regex then determines the actual boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    decode,
    desc,
    first,
    last,
    make_valid_utf8,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
)

_PAIRED = r'(?:[^"]++|"")*+'
_HAS_UNPAIRED_QUOTE = rf'\A{_PAIRED}"'
_MAY_OPEN = rf'(?:\A|,)"{_PAIRED}\z'
_MAY_CLOSE = rf'\A{_PAIRED}"(?:,|\r?\z)'

_RANGE_KEYS = ["file_name", "start"]


def read_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read each ``line`` with its byte range and quote flags, preserving carriage returns."""
    line = (
        make_valid_utf8("value") if encoding == "UTF-8" else decode("value", encoding)
    )
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("serial"),
        line.alias("line"),
    )
    opens, closes = (col("line").rlike(pattern) for pattern in (_MAY_OPEN, _MAY_CLOSE))
    quotes = struct(opens.alias("opens"), closes.alias("closes"))
    return lines_df.withColumn(
        "quotes", when(col("line").rlike(_HAS_UNPAIRED_QUOTE), quotes)
    )


def summarise_ranges(lines_df: DataFrame) -> DataFrame:
    """Return each byte range's file ``header`` and the quote state at both range boundaries."""

    def pick_non_null(agg_func, value: Column) -> Column:
        return agg_func(value, when(value.isNotNull(), col("serial")))

    line_id = col("serial")
    first_line_id = F.min("serial")
    is_non_empty = ~col("line").isin("", "\r")
    ranges_df = lines_df.groupBy(*_RANGE_KEYS).agg(
        count("*").alias("lines"),
        pick_non_null(max_by, col("quotes.opens")).alias("opens"),
        pick_non_null(min_by, col("quotes.closes")).alias("closes"),
        (F.max(_known_record_start(line_id)) - first_line_id).alias("certain"),
        pick_non_null(min_by, when(is_non_empty, col("line"))).alias("header"),
        (F.min(when(is_non_empty, line_id)) - first_line_id).alias("header_no"),
    )
    file_window = Window.partitionBy("file_name").orderBy("start")
    offset = col("offset")
    return ranges_df.withColumn(
        "offset", F.sum("lines").over(file_window) - col("lines")
    ).select(
        *_RANGE_KEYS,
        offset,
        _previous_non_null(col("opens"), file_window).alias("opens_before"),
        _next_non_null(col("closes"), ["file_name"], "start", 1).alias("closes_after"),
        _previous_non_null(offset + col("certain"), file_window).alias(
            "certain_before"
        ),
        first("header", True).over(file_window).alias("header"),
        first(offset + col("header_no"), True).over(file_window).alias("header_no"),
    )


def reassemble_records(lines_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Group lines into rows of ``file_name``, ``header`` and ``text`` (one or more records)."""
    range_window = Window.partitionBy(*_RANGE_KEYS).orderBy("serial")
    opens = col("quotes.opens")
    closes = col("quotes.closes")
    line_no = col("line_no")
    numbered_df = lines_df.join(ranges_df, _RANGE_KEYS).withColumns(
        {
            "line_no": col("offset") + row_number().over(range_window) - 1,
            "continues": coalesce(
                _previous_non_null(opens, range_window), "opens_before"
            )
            & coalesce(
                _next_non_null(closes, _RANGE_KEYS, "serial", 0), "closes_after"
            ),
        }
    )
    previous_start = _previous_non_null(_known_record_start(line_no), range_window)
    chunk_start = coalesce(when(~closes, line_no), previous_start, "certain_before")
    body_df = numbered_df.withColumn("run", chunk_start).filter(
        line_no > col("header_no")
    )
    is_ambiguous = (col("continues") | opens).eqNullSafe(True)
    sorted_lines = sort_array(collect_list(struct(line_no, "line")))["line"]
    chunks = body_df.filter(is_ambiguous).groupBy("file_name", "header", "run")
    chunks = chunks.agg(array_join(sorted_lines, "\n").alias("text")).drop("run")
    return chunks.union(
        body_df.filter(~is_ambiguous).select("file_name", "header", "line")
    )


def _known_record_start(line_no: Column) -> Column:
    """Return the latest line number known from this line's quotes to start a record, or null."""
    return when(~col("quotes.opens"), line_no + 1).when(~col("quotes.closes"), line_no)


def _previous_non_null(value: Column, window: WindowSpec) -> Column:
    return last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _next_non_null(
    value: Column, partition_cols: list[str], order_col: str, offset: int
) -> Column:
    # Sort descending to use a growing frame, which takes linear time, unlike a shrinking frame.
    desc_window = Window.partitionBy(*partition_cols).orderBy(desc(order_col))
    return last(value, True).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -offset)
    )
