import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error
from tokenizers import Tokenizer

from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, to_multiset
from tests.support import read_table_rows
from tillroll.llm.token_rollups import (
    TokenRollup,
    count_tokens,
    delete_delta,
    insert_delta,
    update_delta,
)
from tillroll.llm.vocabularies import load_token_counters

COUNTERS = {"letters": pc.utf8_length, "bytes": pc.binary_length}


def counts(spark, rows, counters=COUNTERS):
    docs = spark.createDataFrame(
        list(rows), "doc_id long, source string, lang string, text string"
    )
    extra_columns = [
        lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, "tokenizer", "n_docs")
    ]
    return count_tokens(docs.select("*", *extra_columns), counters)


def compute_expected_totals(rows) -> Counter:
    totals = defaultdict(int)
    for _, source, lang, text in rows:
        n_bytes = len((text or "").encode())
        totals[source, lang, "letters"] += np.array([1, n_bytes, len(text or "")])
        totals[source, lang, "bytes"] += np.array([1, n_bytes, n_bytes])
    return Counter((*key, *sums.tolist()) for key, sums in totals.items())


def test_incremental_totals_match_full_recompute_after_each_batch(spark, output):
    rng, corpus, rollup = random.Random(0), {}, TokenRollup(spark, output)

    def make_document(doc_id):
        text = rng.choice([None, "", "é" * rng.randint(1, 50)])
        return (
            doc_id,
            rng.choice(["web", "web", "books", None]),
            rng.choice(["en", "de", None]),
            text,
        )

    for batch in range(4):
        changed_rows = [
            corpus.pop(i) for i in rng.sample(sorted(corpus), len(corpus) // 2)
        ]
        deleted_rows, before_update = changed_rows[::2], changed_rows[1::2]
        after_update = [make_document(row[0]) for row in before_update]
        inserted_rows = [make_document(batch * 100 + i) for i in range(20)]
        corpus |= {row[0]: row for row in inserted_rows + after_update}
        deltas = insert_delta(counts(spark, inserted_rows)), delete_delta(
            counts(spark, deleted_rows)
        )
        updates_df = update_delta(
            counts(spark, before_update), counts(spark, after_update)
        )
        assert rollup.commit(f"day {batch}", *deltas, updates_df)
        assert to_multiset(rollup.totals()) == compute_expected_totals(corpus.values())
    rollup.commit("the end", delete_delta(counts(spark, corpus.values())))
    assert rollup.totals().collect() == []


def test_batches_apply_exactly_once_despite_failure_replay_or_late_arrival(
    spark, output
):
    rows = [
        (1, "web", "en", "one"),
        (1, "web", "en", "one"),
        (None, "web", "de", "long " * 10**6),
    ]
    rollup = TokenRollup(spark, output)
    inserts_df = insert_delta(counts(spark, rows))
    assert rollup.totals().collect() == [] and rollup.commit(
        "empty", insert_delta(counts(spark, []))
    )
    assert rollup.commit("early removal", delete_delta(counts(spark, rows[:1])))
    with pytest.raises(PySparkException, match="stopped"):
        rollup.commit("crawl", inserts_df.filter(raise_error("stopped").isNull()))
    assert rollup.commit("crawl", inserts_df) and rollup.commit("nothing")
    reopened = TokenRollup(spark, output)
    assert not reopened.commit("crawl", inserts_df)
    assert reopened.batches() == ["empty", "early removal", "crawl", "nothing"]
    assert to_multiset(reopened.totals()) == compute_expected_totals(rows[1:])


def test_bpe_token_counts_match_huggingface_tokenizer(spark, small_data):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    texts = [row["text"] for row in read_table_rows(small_data, "documents")]
    texts += ["<|endoftext|> it's  here \n", *(text for _, text in EDGE_CASE_ROWS)]
    texts.append("a" + "\n" * 1_100_000 + " b")
    counts_df = counts(
        spark, [(i, "web", "en", t) for i, t in enumerate(texts)], load_token_counters()
    )
    expected = [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    ]
    actual = to_multiset(
        counts_df.filter("tokenizer = 'byte_bpe_50k'"), "doc_id", "n_tokens"
    )
    assert actual == Counter(enumerate(expected))
