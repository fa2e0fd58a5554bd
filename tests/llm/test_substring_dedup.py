import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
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
from tillroll.llm.count_min import DocumentBlocks, SketchSize, magnitudes
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.words import TokenizedBatch

SATURATED_SKETCH_SIZE = SketchSize(
    block_bytes=20_000, shard_bytes=30_000, depth=1, counters_per_byte=0.001
)


def brute_force_dedup(rows, window):
    def sliding_windows(words):
        return [
            (i, tuple(words[i : i + window])) for i in range(len(words) - window + 1)
        ]

    docs = [(i, math.inf if i is None else i, words_of(text)) for i, text in rows]
    min_ranks = {}
    for _, rank, words in docs:
        for _, passage in sliding_windows(words):
            min_ranks[passage] = min(rank, min_ranks.get(passage, rank))
    for doc_id, rank, words in docs:
        removed_indices = {
            i + j
            for i, p in sliding_windows(words)
            if min_ranks[p] < rank
            for j in range(window)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            w for i, w in enumerate(words) if i not in removed_indices
        )


@given(
    st.lists(
        st.none() | st.text(st.sampled_from("aé\0 \n\v ") | st.just("a"), max_size=40)
    )
)
def test_tokenized_batch_splits_hashes_and_joins_words(texts):
    batch = TokenizedBatch(pa.array(texts, pa.string()))
    expected = list(map(words_of, texts))
    all_words = [word for text in expected for word in text]
    hashes = batch.hashes().tolist()
    assert batch.counts.tolist() == list(map(len, expected))
    assert len(set(hashes)) == len(set(all_words)) == len(set(zip(all_words, hashes)))
    odd_length_mask = np.array([len(word) % 2 for word in all_words], bool)
    assert batch.joined(odd_length_mask).to_pylist() == [
        " ".join(w for w in t if len(w) % 2) for t in expected
    ]


def test_count_min_sketch_never_underestimates_and_identifies_most_singletons(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(generate_words(rng, 50, 10**9))) for i in range(200)]

    def count_word_hashes(block):
        return np.unique(TokenizedBatch(block["text"]).hashes(), return_counts=True)

    def build_magnitude_table(block, estimates):
        items = count_word_hashes(block)[0].view(np.int64)
        return pa.table(
            {"item": items, "magnitude": magnitudes(estimates).astype(np.int32)}
        )

    blocks = DocumentBlocks(create_documents_df(spark, rows), SketchSize())
    actual = set(
        to_multiset(
            blocks.revisit(
                blocks.estimate(count_word_hashes),
                build_magnitude_table,
                "item long, magnitude int",
            )
        )
    )
    items, counts = count_word_hashes(pa.table({"text": [text for _, text in rows]}))
    exact_counts = dict(zip(items.view(np.int64).tolist(), counts.tolist()))
    assert len(actual) == len(exact_counts)
    assert all(2**magnitude >= exact_counts[item] for item, magnitude in actual)
    assert sum(magnitude == 0 for _, magnitude in actual) > 0.95 * (counts == 1).sum()


@pytest.mark.parametrize(
    ("window", "size"),
    [(50, SketchSize()), (3, SATURATED_SKETCH_SIZE), (1, SketchSize())],
    ids=["50", "3", "1"],
)
def test_substring_dedup_matches_brute_force(spark, window, size):
    rng = random.Random(window)
    passages = [
        generate_words(rng, count) for count in (window - 1, window, window + 1, 120)
    ]
    rows = [
        (
            i,
            " ".join(
                generate_words(rng, rng.randint(0, 60))
                + rng.choice(passages)
                + generate_words(rng, i % 7)
            ),
        )
        for i in rng.sample(range(500), 150)
    ]
    rows += [
        (600, "again " * 30_000),
        (601, "again\n" * 60),
        (None, "again " * 70),
        *EDGE_CASE_ROWS,
    ]
    result = remove_repeated_passages(create_documents_df(spark, rows), window, size)
    assert to_multiset(result) == Counter(brute_force_dedup(rows, window))


def test_duplicate_windows_are_matched_against_original_text(spark):
    docs = create_documents_df(
        spark, [(1, "a b a b"), (2, "x a b c"), (3, "b c y x c")]
    )
    expected = [(1, 4, 0, "a b a b"), (2, 4, 2, "x c"), (3, 5, 2, "y x c")]
    assert to_multiset(remove_repeated_passages(docs, 2)) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_removes_nothing_from_inputs_shorter_than_window(spark, rows):
    assert to_multiset(
        remove_repeated_passages(create_documents_df(spark, rows))
    ) == Counter(brute_force_dedup(rows, 50))


def test_query_matches_reference_sql(spark, small_data):
    result = queries.substring_dedup(spark, small_data)
    assert_matches_sql(result, statements.SUBSTRING_DEDUP, small_data)
