"""Joins that handle skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    shiftright,
    sort_array,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tillroll.plans.parallelism import get_shuffle_partitions
from tillroll.plans.staging import SALT_COLUMN

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")
_SALTS_PER_TASK = 8
_BUCKETS_PER_SALT = 16
# Size of the bitmap that ``split_by_candidate_keys`` broadcasts: at most 262,144 two-column rows.
_FILTER_BITS = 2**24


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    count_keys_in: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table of unknown size to a large, possibly skewed fact table.

    ``lookup`` is read twice because its size is estimated first, so materialize it if it is
    expensive to compute. If it fits within ``BROADCAST_SETTING`` it is broadcast, avoiding the fact
    table shuffle that AQE would start before learning the size. Otherwise this uses
    ``join_in_place`` for bucketed facts and ``salted_join`` for all others.
    """
    if _can_broadcast(lookup):
        return _select_fact_columns_first(
            facts, facts.join(broadcast(lookup), list(keys), how)
        )
    join_fn = join_in_place if SALT_COLUMN in facts.columns else salted_join
    return join_fn(facts, lookup, keys, how, count_keys_in)


def join_in_place(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join facts from ``stage_bucketed`` by replicating matching ``lookup`` rows to each salt.

    A skewed key costs one row per salt. If ``facts`` is expensive to compute, pass the bucketed
    table it derives from as ``key_source``, which must contain all of its join keys.
    """
    source_df = (
        key_source
        if key_source is not None and SALT_COLUMN in key_source.columns
        else facts
    )
    salted_keys = source_df.select(SALT_COLUMN, *keys).distinct()
    return join_on_salt(facts, salted_keys.join(lookup, list(keys)), keys, how)


def join_on_salt(
    facts: DataFrame, salted_lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on the salt and ``keys`` with a shuffled hash join, which avoids sorting the facts."""
    _validate_join_type(how)
    # If the lookup stayed partitioned by join key, Spark might shuffle the facts to match it.
    build_side = salted_lookup.repartition(SALT_COLUMN).hint("shuffle_hash")
    return _select_fact_columns_first(
        facts, facts.join(build_side, [SALT_COLUMN, *keys], how)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    count_keys_in: DataFrame | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Equi-join with salting to spread skewed keys in ``facts``, including null, across tasks.

    Keys are first hashed into buckets and counted. Each skewed bucket gets as many salts as it
    needs, and its ``lookup`` rows are replicated for each salt. With no skewed buckets this is a
    plain join. The salt is a hash of the whole row, or of the ``salt_by`` columns, so it is
    deterministic across task retries.

    Counting requires an extra scan of the key columns. If ``facts`` is expensive to compute, pass a
    materialized table with the same keys as ``count_keys_in``. The counts affect only partition
    balance, never the result.
    """
    _validate_join_type(how)
    target_salts = get_shuffle_partitions(facts.sparkSession) * _SALTS_PER_TASK
    key_hash = xxhash64(
        *[col(key).try_cast(facts.schema[key].dataType) for key in keys]
    )
    bucket = pmod(key_hash, lit(target_salts * _BUCKETS_PER_SALT)).alias("_bucket")
    skewed_buckets = _find_skewed_buckets(
        facts if count_keys_in is None else count_keys_in, bucket, target_salts
    )
    if not skewed_buckets:
        return _select_fact_columns_first(facts, facts.join(lookup, list(keys), how))
    cases = [
        f"WHEN _bucket IN ({', '.join(map(str, bucket_ids))}) THEN {n}"
        for n, bucket_ids in skewed_buckets
    ]
    num_salts_expr = expr(f"CASE {' '.join(cases)} ELSE 1 END").alias("_pieces")
    num_salts = col("_pieces")
    row_hash = xxhash64(*(salt_by or facts.columns))
    fact_salt = when(num_salts == 1, 0).otherwise(pmod(row_hash, num_salts)).cast("int")
    lookup_salts = explode(sequence(lit(0), num_salts - 1))
    left, right = (
        side.select("*", bucket)
        .select("*", num_salts_expr)
        .select(*side.columns, salt.alias("_salt"))
        for side, salt in ((facts, fact_salt), (lookup, lookup_salts))
    )
    return _select_fact_columns_first(
        facts, left.join(right, [*keys, "_salt"], how).drop("_salt")
    )


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without a shuffle, into rows that may match ``keys_df`` and rows that cannot.

    Matching is null-safe, and key types must be the same on both sides. The bitmap filter has a
    fixed size, so false positives in the first result increase as it fills up and must be resolved
    by a join.
    """
    bit_index = pmod(xxhash64(*keys), lit(_FILTER_BITS)).cast("int")
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_candidate = coalesce(col("_bits").bitwiseAND(bit_mask), lit(0)) != 0
    return joined.filter(is_candidate).select(*df.columns), joined.filter(
        ~is_candidate
    ).select(*df.columns)


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat unmatched lookup rows")


def _find_skewed_buckets(
    df: DataFrame, bucket: Column, target_salts: int
) -> list[tuple[int, list[int]]]:
    """Return buckets with more than ``1 / target_salts`` of the rows, grouped by the number of salts
    they need (a power of two). There are always fewer than ``target_salts`` such buckets.
    """
    bucket_counts = df.groupBy(bucket).count()
    skew_ratio = try_divide(
        col("count") * target_salts, bucket_counts.agg(F.sum("count")).scalar()
    )
    skewed_buckets = bucket_counts.withColumn("held", skew_ratio).filter("held > 1")
    by_num_salts = skewed_buckets.groupBy(F.pow(2, ceil(log2("held"))).cast("int"))
    return sorted(by_num_salts.agg(sort_array(collect_list("_bucket"))).collect())


def _can_broadcast(df: DataFrame) -> bool:
    setting = df.sparkSession.conf.get(BROADCAST_SETTING).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    max_bytes = int(number) * 1024 ** _BYTE_UNITS.index(unit)
    if max_bytes <= 0:
        return False
    fixed_width_types = (
        NumericType,
        BooleanType,
        DateType,
        TimestampType,
        TimestampNTZType,
    )
    variable_width_columns = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    min_row_bytes = 8 * len(df.columns)
    lengths = [
        coalesce(octet_length(col(name).cast("string")), lit(0))
        for name in variable_width_columns
    ]
    # Stop scanning once the row count would exceed the threshold even at the minimum row size.
    row_sizes = df.select(sum(lengths, lit(min_row_bytes)).alias("bytes")).limit(
        max_bytes // min_row_bytes + 1
    )
    return (row_sizes.agg(F.sum("bytes")).first()[0] or 0) <= max_bytes


def _select_fact_columns_first(facts: DataFrame, joined: DataFrame) -> DataFrame:
    return joined.select(*dict.fromkeys([*facts.columns, *joined.columns]))
