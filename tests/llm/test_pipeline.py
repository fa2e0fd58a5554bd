"""End-to-end pipeline tests on a synthetic corpus with injected data quality issues."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_words,
)
from tillroll.llm.unigram import decode
from tillroll.llm.vocabularies import load_piece_tokenizer
from tillroll.plans.staging import stage

RANDOM = random.Random(0)
CLEAN_DOCS = [(i, " ".join(generate_words(RANDOM, 150))) for i in range(300)]
BENCHMARK_ITEM = " ".join(generate_words(RANDOM, 30))
# Documents each filtering stage must drop. "snarf" is a placeholder for a toxic word.
INJECTED_DOCS = {
    "toxicity": [
        (1000 + i, " ".join([*generate_words(RANDOM, 150), "snarf"])) for i in range(60)
    ],
    "exact_dedup": [
        (2000 + i, CLEAN_DOCS[0][1].replace(" ", "\n", i)) for i in range(150)
    ],
    "ngram_jaccard_join": [
        (3000 + i, f"{CLEAN_DOCS[i % 2][1]} and {i}") for i in range(150)
    ],
    "decontamination": [
        (4000, " ".join([*generate_words(RANDOM, 99), BENCHMARK_ITEM.upper(), "end"]))
    ],
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = sum(INJECTED_DOCS.values(), CLEAN_DOCS)
    labels = [(doc_id, int("snarf" in text)) for doc_id, text in rows[::2]]
    tables = {
        "documents": create_documents_df(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_exactly_its_injected_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for name, transform in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(transform(spark, docs, corpus))
        assert filtered_df.dtypes == docs.dtypes
        assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(
            docs, "doc_id", "text"
        ) - Counter(INJECTED_DOCS[name])
        docs = filtered_df


def test_pipeline_output_decodes_to_clean_documents(spark, corpus):
    tokens_df = corpus_pipeline.run(spark, corpus)
    assert to_multiset(tokens_df, "round_trip", "`a.b`") == {
        (True, "a.b"): len(CLEAN_DOCS)
    }
    assert to_multiset(decode(tokens_df, load_piece_tokenizer())) == Counter(CLEAN_DOCS)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", []),
        ("exact_dedup", [9001, 9002, None, 9004, 9007, None, -(2**63)]),
        ("ngram_jaccard_join", [9005, 9007, 9008, 2**63 - 2]),
        ("decontamination", []),
        ("sentencepiece", []),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus, name, dropped
):
    transform = dict(corpus_pipeline.STAGES)[name]
    rows = [*EDGE_CASE_ROWS, (1, "long text " * 100_000)]
    retained_ids = Counter(
        row.doc_id
        for row in transform(spark, create_documents_df(spark, rows), corpus).collect()
    )
    assert retained_ids == Counter(doc_id for doc_id, _ in rows) - Counter(dropped)
    assert transform(spark, create_documents_df(spark, []), corpus).collect() == []
