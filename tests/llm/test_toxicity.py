import random
import zlib
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_words,
)
from tests.support import read_table_rows
from tillroll.llm import queries
from tillroll.llm.toxicity import TrainingConfig, drop_toxic, score_toxicity, train

# Synthetic placeholders for insults and group names.
INSULTS = ["grok", "snarf", "blug"]
GROUPS = ["vons", "quex", "zibs"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def compute_holdout_accuracy(spark, texts, labels, config) -> float:
    """Train on 75% of the rows and return the accuracy on the held-out 25%."""
    train_labels = [(i, label) for i, label in enumerate(labels) if i % 4]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    scores_df = score_toxicity(
        docs_df,
        train(docs_df, create_labels_df(spark, train_labels), config),
        threshold=0.5,
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scores_df.collect()
        if row.doc_id % 4 == 0
    ]
    return sum(is_correct) / len(is_correct)


def test_learns_word_interactions_that_linear_model_cannot(spark):
    rng = random.Random(0)
    # Each insult is toxic only with its matching group, so no single word predicts the label.
    pairs = [(rng.randrange(3), rng.randrange(3)) for _ in range(2400)]
    texts = [
        " ".join([INSULTS[i], *generate_words(rng, 30), GROUPS[g]]) for i, g in pairs
    ]
    labels = [int(i == g) for i, g in pairs]
    assert compute_holdout_accuracy(spark, texts, labels, TrainingConfig()) > 0.98
    assert compute_holdout_accuracy(spark, texts, labels, TrainingConfig(rank=0)) < 0.72


def test_distinguishes_high_from_low_term_frequency(spark):
    rng = random.Random(3)
    # Every text contains the word, but only short texts that repeat it are toxic.
    doc_specs = [rng.choice([(3, 60, 1), (1, 60, 0), (3, 900, 0)]) for _ in range(600)]
    texts = [
        " ".join(generate_words(rng, length) + INSULTS[:1] * count)
        for count, length, _ in doc_specs
    ]
    assert (
        compute_holdout_accuracy(
            spark, texts, [label for *_, label in doc_specs], TrainingConfig()
        )
        > 0.98
    )


def test_heavily_duplicated_long_text_does_not_mask_rare_toxic_terms(spark):
    rng = random.Random(4)
    # The ten insults and the duplicated text are synthetic. No other text shares its words.
    duplicate_text = " ".join(f"{rng.getrandbits(40):010x}" for _ in range(3000))
    labels = [int(i % 3 > 0 and i % 5 < 2) for i in range(600)]
    texts = [
        (
            " ".join(generate_words(rng, 30) + [f"zz{rng.randrange(10)}"] * label)
            if i % 3
            else duplicate_text
        )
        for i, label in enumerate(labels)
    ]
    assert compute_holdout_accuracy(spark, texts, labels, TrainingConfig(steps=60)) == 1


def test_large_toxic_vocabulary_is_not_truncated(spark):
    # Numbers represent 6,000 synthetic insults of varying frequency, 100 per toxic text.
    insults = [[f"{100 * group + i:04d}" for i in range(100)] for group in range(60)]
    insults_per_doc = [
        words for group, words in enumerate(insults) for _ in range(8 + group // 10 * 4)
    ]
    insults_per_doc += [[]] * 1200
    rng = random.Random(5)
    texts = [" ".join(generate_words(rng, 30) + words) for words in insults_per_doc]
    assert (
        compute_holdout_accuracy(
            spark,
            texts,
            [int(bool(words)) for words in insults_per_doc],
            TrainingConfig(steps=100),
        )
        == 1
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    rows = [
        (i, " ".join(generate_words(rng, 40) + [f"Snarf{i}x!"] * (i % 5 == 0)))
        for i in range(600)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (7777, 1),
    ]
    return create_documents_df(spark, rows), create_labels_df(spark, labels)


def test_scores_edge_cases_and_detects_toxic_word_at_end_of_long_text(spark, corpus):
    model = train(*corpus, TrainingConfig(sample_rows=300))
    long_text = " ".join(generate_words(random.Random(2), 500_000))
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, long_text), (2, long_text + " SNARFING")]
    )
    scores = score_toxicity(docs_df, model).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.doc_id for row in scores if row.predicted] == [2]
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df, "doc_id", "text") == Counter(
        [*EDGE_CASE_ROWS, (1, long_text)]
    )


def test_model_is_independent_of_partitioning(corpus, cluster_like):
    docs_df, labels_df = corpus
    model_a, model_b = (
        train(docs_df.repartition(n), labels_df, TrainingConfig(steps=50))
        for n in (1, 7)
    )
    assert (model_a.terms == model_b.terms).all() and (
        model_a.machine.factors == model_b.machine.factors
    ).all()


def test_drops_nothing_with_empty_or_single_class_labels(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    untrained_model = train(create_documents_df(spark, []), create_labels_df(spark, []))
    assert set(to_multiset(score_toxicity(docs_df, untrained_model), "score")) == {
        (0.5,)
    }
    assert (
        score_toxicity(create_documents_df(spark, []), untrained_model).collect() == []
    )
    assert drop_toxic(
        docs_df, train(docs_df, create_labels_df(spark, [(9001, 0)]))
    ).count() == len(EDGE_CASE_ROWS)


def test_query_ranks_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium_data, "labels")
    }
    scores = sorted(queries.toxicity(spark, medium_data).collect())
    assert all(
        r.held_out == is_held_out(r.doc_id) and r.predicted == (r.score >= 0.7)
        for r in scores
    )
    clean_rows, toxic_rows = (
        [r for r in scores if r.held_out and labels.get(r.doc_id) == y] for y in (0, 1)
    )
    auc_terms = [
        (t.score > c.score) + (t.score == c.score) / 2
        for t in toxic_rows
        for c in clean_rows
    ]
    assert sum(auc_terms) / len(auc_terms) > 0.9
    assert sum(row.predicted for row in clean_rows) <= 0.01 * len(clean_rows)

    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    flipped_labels = [
        (i, 1 - label if is_held_out(i) else label) for i, label in labels.items()
    ]
    create_labels_df(spark, flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(queries.toxicity(spark, str(tmp_path)).collect()) == scores
