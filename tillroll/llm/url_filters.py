"""Filter captured pages against the blocklists and allowlists in effect at fetch time.

A list entry has ``list_name``, ``pattern``, ``action`` and ``effective_at``. A pattern is a host
with an optional path prefix, and also matches subdomains and subpaths.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    to_date,
    try_url_decode,
    unix_date,
)

from tillroll.plans.joins import join_lookup
from tillroll.plans.staging import stage

# In ascending precedence, to break ties between entries with the same list, pattern and timestamp.
_ACTIONS = ["remove", "allow", "block"]
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_MAX_EPOCH_DAY = 2**31 - 1


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build ``[valid_from, valid_to)`` intervals with ``list_name``, ``pattern`` and ``action``.

    An entry is valid until the next one for the same list and pattern; the latest has a null
    ``valid_to``. Entries without a host, timestamp or valid action (block, allow or remove) are
    ignored.
    """
    pattern = concat_ws(
        "/", _extract_host("pattern"), _extract_path_segments("pattern")
    ).alias("pattern")
    precedence = array_position(lit(_ACTIONS), lower("action"))
    valid_entries = entries.filter(
        (_extract_host("pattern") != "") & (precedence > 0) & isnotnull("effective_at")
    )
    events = valid_entries.groupBy(
        "list_name", pattern, col("effective_at").alias("valid_from")
    ).agg(max_by(lower("action"), precedence).alias("action"))
    window = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    changes = events.withColumn("was", lag("action").over(window)).filter(
        "NOT action <=> was"
    )
    intervals = changes.withColumn("valid_to", lead("valid_from").over(window))
    return intervals.filter("action != 'remove'").select(
        "list_name", "pattern", "action", "valid_from", "valid_to"
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each row as a ``capture`` struct, a ``blocked`` flag and the matched interval, if any.

    ``captures`` must have ``page_id``, ``url`` and ``fetched_at``, a timestamp of the same type as
    ``effective_at``.

    The most specific entry in effect at fetch time applies: longest host first, then longest path,
    with block taking precedence on ties. Scheme, port, query string and host case are ignored.
    Captures with a null timestamp are matched against open-ended intervals, captures without a
    host are not blocked, and duplicate rows are preserved.
    """
    intervals = stage(build_validity_intervals(entries))
    fetch_key = struct("page_id", "url", "fetched_at").alias("fetch")
    keyed_captures = captures.select(fetch_key, struct("*").alias("capture"))
    candidates = stage(
        _generate_candidate_patterns(keyed_captures.select("fetch"), intervals)
    )

    # Bucket intervals by day first, so a hot host's captures are not joined to its entire history.
    overlaps_day = col("day").between(
        _to_epoch_day("valid_from"), _to_epoch_day("valid_to")
    )
    daily_intervals = (
        candidates.select("pattern", "day")
        .distinct()
        .join(intervals, "pattern")
        .filter(overlaps_day)
    )
    fetched_at = col("fetch.fetched_at")
    has_started = fetched_at.isNull() | (col("valid_from") <= fetched_at)
    not_expired = isnull("valid_to") | (fetched_at < col("valid_to"))
    matches = join_lookup(
        candidates, stage(daily_intervals), ["pattern", "day"]
    ).filter(has_started & not_expired)

    entry = struct(*intervals.columns).alias("entry")
    best_entry = F.max(struct("labels", "depth", "action", entry))["entry"].alias(
        "entry"
    )
    best_matches = matches.groupBy("fetch").agg(best_entry)
    is_blocked = col("entry.action").eqNullSafe("block").alias("blocked")
    return keyed_captures.join(best_matches, "fetch", "left").select(
        "capture", is_blocked, "entry.*"
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the captures that were not blocked at fetch time, preserving all input columns."""
    return (
        flag_blocked_captures(captures, entries)
        .filter("NOT blocked")
        .select("capture.*")
    )


def _generate_candidate_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Generate all patterns matching each fetch, up to the maximum listed host and path depths."""
    pattern_sizes = size(split(_extract_host("pattern"), r"\.")), size(
        _extract_path_segments("pattern")
    )
    max_labels, max_depth = (
        n or 1 for n in intervals.agg(*map(F.max, pattern_sizes)).first()
    )
    parsed = fetches.withColumns(
        {
            "host": _extract_host("fetch.url"),
            "path": _extract_path_segments("fetch.url"),
        }
    )
    num_labels = least(size(split("host", r"\.")), lit(max_labels))
    depth = least(size("path"), lit(max_depth))
    suffixes = parsed.withColumn("labels", explode(sequence(lit(1), num_labels)))
    prefixes = suffixes.withColumn("depth", explode(sequence(lit(0), depth)))
    pattern = expr(
        "concat_ws('/', substring_index(host, '.', -labels), slice(path, 1, depth))"
    )
    day = _to_epoch_day("fetch.fetched_at").alias("day")
    return prefixes.select("fetch", "labels", "depth", pattern.alias("pattern"), day)


def _extract_host(url_col: str) -> Column:
    return btrim(lower(regexp_extract(url_col, _URL_PATTERN, 1)), lit("."))


def _extract_path_segments(url_col: str) -> Column:
    path = regexp_extract(url_col, _URL_PATTERN, 2)
    decoded = try_url_decode(replace(path, lit("+"), lit("%2B")))
    return array_remove(split(coalesce(decoded, path), "/"), "")


def _to_epoch_day(timestamp_col: str) -> Column:
    return coalesce(unix_date(to_date(timestamp_col)), lit(_MAX_EPOCH_DAY))
