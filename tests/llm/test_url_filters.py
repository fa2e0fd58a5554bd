"""Tests for URL blocklist filtering. All hosts and lists are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta
from urllib.parse import urlsplit

from pyspark.sql.functions import create_map, lit

from tests.llm.support import to_multiset
from tillroll.llm.url_filters import (
    drop_blocked,
    flag_blocked_captures,
    build_validity_intervals,
)


def timestamp_at_hour(hour):
    return None if hour is None else datetime(2024, 4, 5) + timedelta(hours=hour)


def entries(spark, rows):
    schema = (
        "list_name string, pattern string, action string, effective_at timestamp_ntz"
    )
    return spark.createDataFrame(
        [(*row[:3], timestamp_at_hour(row[3])) for row in rows], schema
    )


def create_captures_df(spark, rows):
    capture_rows = [
        (i % 3 or None, url, timestamp_at_hour(hour))
        for i, (url, hour) in enumerate(rows)
    ]
    colliding_columns = (
        "pattern",
        "day",
        "fetch",
        "capture",
        "blocked",
        "entry",
        "host",
        "_salt",
        "a.b",
    )
    df = spark.createDataFrame(
        capture_rows, "page_id long, url string, fetched_at timestamp_ntz"
    )
    headers = create_map(lit("server"), lit("x")).alias("headers")
    return df.select(
        "*", headers, *[lit(name).alias(name) for name in colliding_columns]
    )


def is_blocked(url, fetch_hour, events) -> bool:
    """Return whether the URL is blocked by replaying list events up to the fetch time."""
    latest_actions, url_parts = {}, urlsplit(url)
    for list_name, pattern, action, effective_hour in sorted(
        events, key=lambda e: (e[3], "rab".index(e[2][0]))
    ):
        if fetch_hour is None or effective_hour <= fetch_hour:
            latest_actions[list_name, pattern] = action
    matching_rules = [
        (pattern.count("."), pattern.count("/"), action)
        for (_, pattern), action in latest_actions.items()
        if action != "remove"
        and f".{pattern}/" in f".{url_parts.hostname}{url_parts.path}/"
    ]
    return bool(matching_rules) and max(matching_rules)[2] == "block"


def test_builds_validity_intervals_from_entries(spark):
    rows = [
        ("ads", "HTTPS://A.test./x/", "block", 1),
        ("ads", "a.test/x", "BLOCK", 2),
        ("ads", "a.test/x", "remove", 3),
        ("ads", "a.test/x", "allow", 5),
        ("ads", "a.test/x", "remove", 7),
        ("ads", "a.test/x", "block", 7),
        (None, "a.test/x", "block", 4),
        (None, "a.test/x", "block", 4),
        ("ads", "b.test", "remove", 1),
        ("ads", None, "block", 1),
        ("ads", "/x", "block", 1),
        ("ads", "c.test", None, 1),
        ("ads", "c.test", "ban", 1),
        ("ads", "c.test", "block", None),
    ]
    intervals = [
        ("ads", "block", 1, 3),
        ("ads", "allow", 5, 7),
        ("ads", "block", 7, None),
    ]
    intervals.append((None, "block", 4, None))
    expected = [
        (name, "a.test/x", action, timestamp_at_hour(start), timestamp_at_hour(end))
        for name, action, start, end in intervals
    ]
    assert to_multiset(build_validity_intervals(entries(spark, rows))) == Counter(
        expected
    )


def test_blocked_flags_match_event_replay(spark, cluster_like):
    rng = random.Random(0)
    hosts = ["test", "a.test", "www.a.test", "ba.test", "x.y.b.test", "b.test"]
    paths = ["", "/en", "/en/1", "/english", "/de/1/2"]
    events = [
        (
            rng.choice("pq"),
            rng.choice(hosts) + rng.choice(paths),
            action,
            rng.randrange(120),
        )
        for action in rng.choices(["block", "allow", "remove"], k=150)
    ]
    rows = [
        (
            f"https://{rng.choice(hosts)}{rng.choice(paths)}",
            rng.choice([None, *range(-5, 130)]),
        )
        for _ in range(1500)
    ] + [("http://www.a.test/en", 60)] * 750
    result_df = flag_blocked_captures(
        create_captures_df(spark, rows), entries(spark, events)
    )
    expected = Counter(
        (url, timestamp_at_hour(hour), is_blocked(url, hour, events))
        for url, hour in rows
    )
    assert (
        to_multiset(result_df, "capture.url", "capture.fetched_at", "blocked")
        == expected
    )


def test_handles_interval_boundaries_url_variants_and_edge_cases(spark):
    entries_df = entries(
        spark, [("p", "a.test/é", "block", 10), ("p", "a.test/é", "remove", 20)]
    )
    blocked_rows = [
        ("a.test/é", 10),
        (" HTTP://me:pw@WWW.A.Test.:8080//%C3%A9/more?q=1#top", 19.999),
        ("http://" + "x." * 50_000 + "a.test/é" + "/y" * 50_000, 15),
    ]
    allowed_rows = [
        ("a.test/é", 9.999),
        ("a.test/é", 20),
        ("a.test/é", None),
        ("a.test/éa", 15),
    ]
    unmatched_urls = None, "", "://", "a.test.evil.test/é", "b.test/%?a.test/é"
    allowed_rows += [(url, 15) for url in unmatched_urls] * 2
    captures_df = create_captures_df(spark, blocked_rows + allowed_rows)
    filtered_df = drop_blocked(captures_df, entries_df)
    assert filtered_df.dtypes == captures_df.dtypes
    assert to_multiset(filtered_df, "url", "fetched_at") == Counter(
        (url, timestamp_at_hour(hour)) for url, hour in allowed_rows
    )
    assert drop_blocked(captures_df, entries(spark, [])).count() == captures_df.count()
    assert (
        flag_blocked_captures(create_captures_df(spark, []), entries_df).collect() == []
    )
