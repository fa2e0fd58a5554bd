import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    to_multiset,
    create_documents_df,
    generate_words,
)
from tillroll.llm import queries, statements
from tillroll.llm.arrays import mix
from tillroll.llm.components import connected_components
from tillroll.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tillroll.llm.prefix_signatures import PrefixScheme


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_similar_pairs(rows, width, threshold):
    shingle_sets = [(i, shingles(text, width)) for i, text in rows if i is not None]
    return {
        (min(i, j), max(i, j)): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a
        and b
        and i != j
        and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    }


def compute_component_roots(edges) -> dict:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate text clusters by accumulating small edits, so many pairs are near the threshold."""
    rng, texts = random.Random(seed), []
    for length, n_variants in ((6, 10), (18, 25), (40, 30), (70, 110), (400, 15)):
        cluster = [generate_words(rng, length)]
        for _ in range(n_variants):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 1 + length // 60)):
                pos = rng.randint(0, len(words))
                words[pos : pos + rng.randint(0, 1)] = generate_words(
                    rng, rng.randint(0, 2)
                )
            cluster.append(words)
        texts += cluster
    return list(zip(rng.sample(range(5000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.85", "1"])
@pytest.mark.parametrize("class_starts", [(), (1,), (1, 1), (2, 4)])
def test_similar_sets_share_signature_and_pass_candidate_filters(
    threshold, class_starts
):
    rng = random.Random(threshold)
    scheme = PrefixScheme(Fraction(threshold), class_starts)
    for _ in range(300):
        union_size = rng.choice([1, 2, 3, 5, 8, 17, 33, 70, 140])
        max_diff = int(union_size * (1 - scheme.threshold))
        tokens = mix(np.array(rng.sample(range(1, 10**9), union_size), np.uint64))
        ranks = np.array([rng.randint(1, 5) for _ in tokens])
        # The worst case for prefix filtering is when all differing tokens sort first.
        order = (
            np.lexsort([tokens, ranks]) if rng.random() < 0.6 else np.arange(union_size)
        )
        side = np.zeros(union_size, int)
        side[order[:max_diff]] = rng.choices(
            [1, 2], [rng.random() ** 3, rng.random() ** 3], k=max_diff
        )
        ranks[(side > 0) & (ranks == 1)] = rng.randint(0, 1)
        left, right = (
            sorted(np.flatnonzero(side != s), key=tokens.__getitem__) for s in (1, 2)
        )
        assert scheme.may_have_partner(ranks[left]) and scheme.may_have_partner(
            ranks[right]
        )
        a, b = (
            scheme.signatures(tokens[indices], ranks[indices])
            for indices in (left, right)
        )
        assert any(
            a[key] >= len(right) and b[key] >= len(left) for key in a.keys() & b.keys()
        )
        a, b = (
            scheme.outline(tokens[indices], ranks[indices]) for indices in (left, right)
        )
        hamming_distance = sum(
            ((a[half] ^ b[half]) % 2**64).bit_count() for half in ("low", "high")
        )
        assert hamming_distance <= a["allowance"] + b["allowance"]


def test_frequent_tokens_use_linear_number_of_composite_signatures():
    scheme = PrefixScheme(Fraction("0.85"))
    tokens = np.sort(mix(np.arange(1, 20_001, dtype=np.uint64)))
    single_token_keys = {token % 2**63 for token in tokens.tolist()}
    rare, frequent = (
        scheme.signatures(tokens, np.full(len(tokens), rank)) for rank in (1, 20)
    )
    assert len(rare) == 3001 and rare.keys() <= single_token_keys
    assert len(frequent) < len(tokens) and not frequent.keys() & single_token_keys


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    path = random.Random(3).sample(range(1000), 40)
    edges = [*zip(path, path[1:]), *((5000, 2000 + i) for i in range(30)), (7777, 7777)]
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=25
    )
    expected = [
        pair for pair in compute_component_roots(edges).items() if pair[0] != pair[1]
    ]
    assert to_multiset(result) == Counter(expected)


@pytest.mark.parametrize(
    ("width", "threshold", "classes"), [(4, 0.85, (6, 11)), (2, 0.8, (2, 4))]
)
def test_components_and_pairs_match_brute_force(spark, width, threshold, classes):
    long_text = " ".join(generate_words(random.Random(0), 30_000))
    rows = [
        *generate_near_duplicate_corpus(width),
        (6000, long_text),
        (6001, long_text + " end"),
        *EDGE_CASE_ROWS,
    ]
    similar_pairs = brute_force_similar_pairs(rows, width, threshold)
    roots = compute_component_roots(similar_pairs)
    join = JaccardJoin(create_documents_df(spark, rows), width, threshold, classes)
    expected = [(i, len(shingles(text, width)), roots.get(i, i)) for i, text in rows]
    assert to_multiset(join.components()) == Counter(expected)
    duplicates = dict(to_multiset(join.copies()).keys())
    assert all(
        similar_pairs[canonical_id, duplicate_id] == 1
        for duplicate_id, canonical_id in duplicates.items()
    )
    expected_pairs = [
        (*pair, s) for pair, s in similar_pairs.items() if not duplicates.keys() & pair
    ]
    assert to_multiset(join.pairs()) == Counter(expected_pairs)


def test_large_near_duplicate_cluster_needs_linear_number_of_comparisons(
    spark, monkeypatch
):
    rng = random.Random(4)
    comparison_counts = []
    original_verified = JaccardJoin._verified
    words = generate_words(rng, 200)
    variants = ([*words[: i % 200], f"edit{i}", *words[i % 200 :]] for i in range(3000))

    def count_and_verify(join, pairs):
        comparison_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    join = JaccardJoin(
        create_documents_df(spark, list(enumerate(map(" ".join, variants))))
    )
    assert to_multiset(join.components(), "component_id") == {(0,): 3000}
    assert sum(comparison_counts) < 2 * 3000


def test_keeps_one_row_per_component(spark, cluster_like):
    rows = [(3, "a b c d"), (2, "A b c d e"), (1, "a b x y z"), (4, "p"), (4, "p")]
    unmatched_rows = [(5, ""), (6, None), (None, "p")]
    docs = create_documents_df(spark, rows + unmatched_rows)
    deduped_df = drop_near_duplicates(docs, width=1, threshold=0.8)
    assert deduped_df.dtypes == docs.dtypes
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(
        rows[1:4] + unmatched_rows
    )


def test_empty_input_has_no_components(spark):
    assert JaccardJoin(create_documents_df(spark, [])).components().collect() == []


def test_query_matches_reference_sql(spark, medium_data):
    result = queries.ngram_jaccard_join(spark, medium_data)
    assert_matches_sql(result, statements.NGRAM_JACCARD_JOIN, medium_data)
