import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    to_multiset,
    create_documents_df,
    generate_words,
    words_of,
)
from tillroll.llm import queries, statements
from tillroll.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillroll.llm.quotient_filter import QuotientFilter, find_duplicate_fingerprints

FINGERPRINTS = (
    st.integers(0, 2**64 - 1) | st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)
)


@given(st.lists(st.lists(FINGERPRINTS, min_size=1), min_size=1))
def test_quotient_filters_of_any_size_merge_losslessly(partitions):
    arrays = [np.array(sorted(partition), np.uint64) for partition in partitions]
    merged = QuotientFilter.merge(QuotientFilter.of(a, np.ones_like(a)) for a in arrays)
    fingerprints, counts = merged.entries()
    expected = sorted(
        Counter(value for partition in partitions for value in partition).items()
    )
    assert list(zip(fingerprints.tolist(), counts.tolist())) == expected


def test_reports_only_duplicate_fingerprints(spark):
    values = [*range(-300, 300), 7, -7, *[2**63 - 1] * 500]
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    assert to_multiset(find_duplicate_fingerprints(df, per_filter=50)) == Counter(
        [(7,), (-7,), (2**63 - 1,)]
    )


@pytest.mark.parametrize("bits", [64, 3])
def test_duplicate_groups_match_brute_force_despite_hash_collisions(
    spark, cluster_like, bits
):
    rng = random.Random(1)
    texts = [generate_words(rng, rng.randint(1, 30)) for _ in range(80)]
    rows = [
        (i, rng.choice([" ", "\n", "  "]).join(rng.choice(texts))) for i in range(120)
    ]
    rows += [(200 + i, "a third of all rows") for i in range(70)]
    rows += [(300, "long " * 200_000), (301, "long" * 200_000), *EDGE_CASE_ROWS]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(words_of(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    expected = Counter(
        (member[2], min(group)[2], len(group), rank == 0, normalised)
        for normalised, group in groups.items()
        for rank, member in enumerate(sorted(group))
    )
    assert (
        to_multiset(
            find_exact_duplicates(create_documents_df(spark, rows), bits).drop(
                "document"
            )
        )
        == expected
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = create_documents_df(
        spark, [(1, "ab"), (3, "a b"), (2, "ab\n"), (4, "Ab"), (5, "x"), (5, "x")]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(
        [(2, "ab\n"), (4, "Ab"), (5, "x")]
    )


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.exact_dedup(spark, medium_data), statements.EXACT_DEDUP, medium_data
    )
