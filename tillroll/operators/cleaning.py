"""Clean raw order lines into the base table for all downstream jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, when, xxhash64, year
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillroll.functions.dates import month_label, month_start, parse_date, ship_days
from tillroll.functions.text import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    quoted,
    strip_whitespace,
)
from tillroll.plans.joins import split_by_candidate_keys
from tillroll.plans.portions import BoundedPartitioner, sort_in_bounded_partitions
from tillroll.schema import (
    DATE_COLUMNS,
    MEASURES,
    RAW_COLUMNS,
    TEXT_COLUMNS,
    columns_of_type,
    conform_to_schema,
    select_known_columns,
)

_ROW_HASH_COLUMN = "_row_hash"


def clean_orders(raw: DataFrame) -> DataFrame:
    """Parse dates, trim strings, drop exact duplicates and add four derived date columns.

    Fails fast if a required column is missing. Unknown columns are dropped.
    """
    return add_date_columns(drop_duplicate_rows(normalise(raw)))


def clean_narrow(raw: DataFrame, texts: Iterable[str] = ()) -> DataFrame:
    """Clean like ``clean_orders``, keeping numbers, dates and only the text columns in ``texts``.

    Deduplication has to compare every column, so the other text columns are shuffled as a
    fingerprint, which cuts the shuffle size to about a third. A false duplicate would have to match
    on ``row_id``, both dates, all four measures and the 128-bit fingerprint.
    """
    narrow = normalise_with_fingerprint(raw, texts)
    return add_date_columns(
        drop_duplicate_rows(narrow, sift=False).drop(*FINGERPRINT_COLUMNS)
    )


def normalise(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Apply the row-level cleaning steps, which also work on streaming DataFrames.

    Dates are parsed before strings are trimmed, so a whitespace-padded date fails to parse. The
    ``keep`` columns pass through unchanged.
    """
    keep = list(keep)
    conformed = select_known_columns(conform_to_schema(raw), [*RAW_COLUMNS, *keep])
    return trim_strings(parse_dates(conformed), skip=keep)


def normalise_with_fingerprint(
    raw: DataFrame, texts: Iterable[str] = (), keep: Iterable[str] = ()
) -> DataFrame:
    """Normalise rows, replacing text columns not in ``texts`` with ``FINGERPRINT_COLUMNS``."""
    parsed = parse_dates(conform_to_schema(raw))
    input_cols = set(raw.columns)
    trimmed = {
        name: strip_whitespace(name) for name in TEXT_COLUMNS if name in input_cols
    }
    text_cols = [trimmed.pop(name).alias(name) for name in texts if name in trimmed]
    fingerprint_cols = fingerprint(trimmed.values())
    return parsed.select(
        "row_id", *DATE_COLUMNS, *MEASURES, *text_cols, *fingerprint_cols, *keep
    )


def parse_dates(df: DataFrame, columns: Iterable[str] = DATE_COLUMNS) -> DataFrame:
    """Parse month/day/year strings as dates. Invalid values become null and the row is kept.

    Date and timestamp columns are cast to date instead of parsed.
    """
    temporal_cols = columns_of_type(df, DateType, TimestampType, TimestampNTZType)
    return df.withColumns(
        {
            c: col(c).cast("date") if c in temporal_cols else parse_date(c)
            for c in columns
        }
    )


def trim_strings(df: DataFrame, skip: Iterable[str] = ()) -> DataFrame:
    """Strip leading and trailing whitespace from every string column not in ``skip``."""
    string_cols = set(columns_of_type(df, StringType)).difference(skip)
    return df.withColumns({name: strip_whitespace(name) for name in string_cols})


def drop_duplicate_rows(df: DataFrame, sift: bool = True) -> DataFrame:
    """Deduplicate rows on all columns.

    Duplicates share their integral and decimal values, so rows are first counted by a hash of those
    columns. Only candidate duplicates are held in memory, shuffled and compared in full; the other
    rows pass through. If the hash is heavily skewed, as with list-price lines that have no ids,
    string and date columns are hashed too. Both steps use ``BoundedPartitioner``, regardless of the
    number of rows or duplicates. ``df`` is counted eagerly and scanned several times, so
    materialise it if it is expensive to compute.

    With ``sift=False`` the hash prefilter is skipped and all rows are compared in one scan, which
    suits narrow rows. If the next step ignores duplicates anyway, Catalyst then optimises the
    deduplication away and prunes unused columns.
    """
    numeric_cols = columns_of_type(df, IntegralType, DecimalType)
    if not (sift and numeric_cols) or df.isStreaming:
        return df.distinct()
    non_numeric_cols = _hashable_string_and_date_columns(df)
    hashed, partitioner = _hash_rows(df, numeric_cols)
    if partitioner.has_crowded_keys and non_numeric_cols:
        # Partition sizes are not bounded for hot keys, so their rows must deduplicate to one.
        hashed, partitioner = _hash_rows(df, [*numeric_cols, *non_numeric_cols])
    counts = partitioner.group(
        hashed.select(_ROW_HASH_COLUMN),
        lambda part: part.groupBy(_ROW_HASH_COLUMN).count(),
    )
    # A plain filter would let the join's null check be pushed down, hashing each row twice.
    duplicate_hashes = counts.select(
        when(col("count") > 1, col(_ROW_HASH_COLUMN)).alias(_ROW_HASH_COLUMN)
    ).dropna()
    candidates, unique_rows = split_by_candidate_keys(
        hashed, duplicate_hashes, [_ROW_HASH_COLUMN]
    )
    deduplicated = partitioner.group(
        candidates, lambda part: part.distinct(), spread_by=non_numeric_cols
    )
    return unique_rows.union(deduplicated).drop(_ROW_HASH_COLUMN)


def add_calendar_columns(df: DataFrame) -> DataFrame:
    """Add the order's year, the first day of its month and its ``YYYY-MM`` label."""
    date = col("order_date")
    return df.withColumns(
        {
            "order_year": year(date),
            "order_month": month_start(date),
            "order_yearmonth": month_label(date),
        }
    )


def add_date_columns(df: DataFrame) -> DataFrame:
    """Apply ``add_calendar_columns`` and add the days from order to shipment."""
    return add_calendar_columns(df).withColumn(
        "ship_days", ship_days("ship_date", "order_date")
    )


def date_sort_columns(lines: DataFrame) -> list[str]:
    """Return sort keys for a deterministic date order, using all other columns as tiebreakers."""
    return list(dict.fromkeys(["order_date", "row_id", *lines.columns]))


def sort_by_order_date(
    lines: DataFrame, estimated_rows: int | None = None
) -> DataFrame:
    """Sort by ascending order date, nulls last. Shuffles discard ordering, so call this last.

    Triggers a count unless ``estimated_rows`` is given; the estimate only sets the number of tasks.
    """
    sort_keys = [asc_nulls_last(name) for name in date_sort_columns(lines)]
    return sort_in_bounded_partitions(lines, sort_keys, estimated_rows)


def _hash_rows(
    df: DataFrame, columns: Iterable[str]
) -> tuple[DataFrame, BoundedPartitioner]:
    """Return ``df`` with a hash of ``columns`` added, and a partitioner keyed on that hash."""
    hashed = df.withColumn(_ROW_HASH_COLUMN, xxhash64(*map(quoted, columns)))
    return hashed, BoundedPartitioner(
        hashed.select(_ROW_HASH_COLUMN), [_ROW_HASH_COLUMN]
    )


def _hashable_string_and_date_columns(df: DataFrame) -> list[str]:
    """List the string, binary, date and timestamp columns that are safe to hash.

    Collated strings are excluded because values that compare equal can have different hashes.
    """
    types = (
        StringType(),
        BinaryType(),
        DateType(),
        TimestampType(),
        TimestampNTZType(),
    )
    return [field.name for field in df.schema if field.dataType in types]
