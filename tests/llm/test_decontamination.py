import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_words,
)
from tests.support import read_table_rows
from tillroll.llm import queries
from tillroll.llm.decontamination import (
    ContaminationConfig,
    score_contamination,
    drop_contaminated,
    find_contaminated_passages,
)
from tillroll.llm.simhash import BITS, MAX_FEATURES, block_keys, probe_masks, simhash


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_simhash_matches_bitwise_majority_vote(spark):
    rng = random.Random(0)
    hash_lists = [
        [rng.getrandbits(64) - 2**63 for _ in range(n)]
        for n in range(1, MAX_FEATURES + 1)
    ]
    hash_lists += [[-1] * MAX_FEATURES, [0] * MAX_FEATURES]
    df = spark.createDataFrame(
        [(hashes,) for hashes in hash_lists], "hashes array<long>"
    )
    for hashes, fingerprint in df.select(
        "hashes", simhash("hashes", MAX_FEATURES)
    ).collect():
        votes = [sum(value >> bit & 1 for value in hashes) for bit in range(BITS)]
        assert fingerprint == sum(
            2**bit for bit, n in enumerate(votes) if 2 * n > len(hashes)
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_fingerprints_within_hamming_radius_share_probed_block_key(spark, radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(BITS) for _ in range(2000)]
    pairs = [
        (fp, fp ^ sum(2**bit for bit in rng.sample(range(BITS), radius)))
        for fp in fingerprints
    ]
    df = spark.createDataFrame(pairs, "one long, other long")
    masks = set(probe_masks(radius))
    keys_df = df.select([block_keys(col(name), lit(13)) for name in df.columns])
    for left_keys, right_keys in keys_df.collect():
        assert any(a ^ b in masks for a, b in zip(left_keys, right_keys))


def test_detects_items_of_any_length_at_any_offset(spark, cluster_like):
    rng = random.Random(1)
    items = {n: [f"item{n}", *generate_words(rng, n - 1)] for n in [*range(1, 80), 300]}
    rows, expected = [], []
    for n, item in items.items():
        for offset in (0, *rng.sample(range(1, 30), 4)):
            text = " ".join(
                generate_words(rng, offset)
                + item
                + generate_words(rng, rng.choice([0, 25]))
            )
            rows.append(
                (len(rows), rng.choice([text, text.upper().replace(" ", "!!\n")]))
            )
            expected.append((len(rows) - 1, n, n, 1.0))
    rows += [(5000 + i, " ".join(generate_words(rng, 300))) for i in range(50)]
    rows.append((6000, " ".join(generate_words(rng, 200_000) + items[40])))
    benchmark_df = benchmark(spark, [(n, " ".join(item)) for n, item in items.items()])
    matches_df = find_contaminated_passages(
        create_documents_df(spark, rows),
        benchmark_df,
        ContaminationConfig(index_rows=50_000),
    )
    actual = to_multiset(matches_df, "doc_id", "item_id", "n_words", "similarity")
    assert actual == Counter([*expected, (6000, 40, 40, 1.0)])


def test_idf_weighting_detects_edited_items_and_ignores_shared_template(spark):
    template = [f"rule{i}" for i in range(50)]
    items = [template + [f"own{n}x{i}" for i in range(10)] for n in range(9)]
    texts = [
        template + ["something", "else"] * 5,
        items[0][:2] + ["edited"] + items[0][3:],
        ["before"] + items[1][:3] + ["added"] + items[1][3:],
    ]
    docs = create_documents_df(spark, list(enumerate(map(" ".join, texts))))
    benchmark_df = benchmark(spark, list(enumerate(map(" ".join, items))))
    shared_idf = math.log1p(9 / 9)
    unique_idf = math.log1p(9 / 1)
    similarity = pytest.approx(
        (43 * shared_idf + 10 * unique_idf) / (46 * shared_idf + 10 * unique_idf)
    )
    actual = sorted(
        to_multiset(
            find_contaminated_passages(docs, benchmark_df),
            "doc_id",
            "item_id",
            "similarity",
        )
    )
    assert actual == [(1, 0, similarity), (2, 1, similarity)]


def test_detection_with_mid_item_edits_matches_brute_force(spark):
    def shingles(words):
        return set(zip(*(words[offset:] for offset in range(5))))

    # The benchmark items and the edits applied to their copies are synthetic.
    rng = random.Random(2)
    items = [generate_words(rng, n) for n in (24, 29, 30, 38, 45, 56, 73, 120)]
    items += [items[4][:20] + generate_words(rng, 25), generate_words(rng, 12) * 4]
    texts = []
    for item in items * 40:
        words = list(item)
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(words) // 4, 3 * len(words) // 4)
            n_removed, n_added = rng.choice(
                [(1, 1), (2, 2), (0, 1), (0, 4), (0, 9), (1, 0)]
            )
            words[pos : pos + n_removed] = [
                f"edit{rng.randrange(999)}" for _ in range(n_added)
            ]
        texts.append(
            generate_words(rng, rng.randrange(30))
            + words
            + generate_words(rng, 3)
            + item[:7]
        )
    shingle_freqs = Counter(shingle for item in items for shingle in shingles(item))
    expected = {}
    for item_id, item in enumerate(items):
        weights = {s: math.log1p(len(items) / shingle_freqs[s]) for s in shingles(item)}
        window_size = len(item) + len(item) // 8 * 2
        for doc_id, words in enumerate(texts):
            passages = (
                shingles(words[pos : pos + window_size]) for pos in range(len(words))
            )
            if shingles(words) & weights.keys():
                max_overlap = max(
                    sum(weights.get(s, 0) for s in passage) for passage in passages
                )
                if (similarity := max_overlap / sum(weights.values())) >= 0.8 - 1e-12:
                    expected[doc_id, item_id] = similarity
    docs = create_documents_df(spark, list(enumerate(map(" ".join, texts))))
    matches = find_contaminated_passages(
        docs, benchmark(spark, list(enumerate(map(" ".join, items))))
    ).collect()
    assert 100 < len(matches) == len(expected) < len(texts)
    assert {(r.doc_id, r.item_id): r.similarity for r in matches} == pytest.approx(
        expected
    )


def test_match_reports_item_start_offset(spark):
    item = [f"word{i}" for i in range(40)]
    texts = [item, ["x"] * 7 + item + item, ["x"] * 9 + item[2:], item[20:25] + item]
    docs = create_documents_df(spark, list(enumerate(map(" ".join, texts))))
    matches_df = find_contaminated_passages(
        docs, benchmark(spark, [(1, " ".join(item))])
    )
    assert to_multiset(matches_df, "doc_id", "first_word") == Counter(
        enumerate([0, 7, 7, 5])
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    items = [
        (1, None),
        (2, " ?! "),
        (3, "The same"),
        (3, "The same"),
        (None, "two texts"),
    ]
    benchmark_df = benchmark(spark, items)
    item_id_by_text = {"twice the same row": 3, "with two texts": None}
    assert to_multiset(score_contamination(docs, benchmark_df)) == Counter(
        (
            (i, True, 1, 1.0, item_id_by_text[text])
            if text in item_id_by_text
            else (i, False, 0, 0.0, None)
        )
        for i, text in EDGE_CASE_ROWS
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.dtypes == docs.dtypes
    assert to_multiset(clean_df, "doc_id", "text") == Counter(
        r for r in EDGE_CASE_ROWS if r[1] not in item_id_by_text
    )


def test_empty_inputs_report_no_contamination(spark):
    assert (
        score_contamination(
            create_documents_df(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert drop_contaminated(
        create_documents_df(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_query_matches_brute_force(spark, medium_data):
    def shingles(text):
        words = re.findall(r"[^\W_]+", text.upper())
        return set(zip(*(words[offset:] for offset in range(5))))

    items = [
        shingles(item["text"]) for item in read_table_rows(medium_data, "benchmark")
    ]
    expected = Counter()
    for doc in read_table_rows(medium_data, "documents"):
        doc_shingles = shingles(doc["text"])
        expected[
            doc["doc_id"],
            sum(len(item & doc_shingles) >= 0.8 * len(item) for item in items),
        ] += 1
    result = queries.benchmark_decontamination(spark, medium_data)
    assert any(n_items for _, n_items in expected)
    assert to_multiset(result, "doc_id", "n_items") == expected
