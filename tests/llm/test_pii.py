"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, size

from tests.llm.support import EDGE_CASE_ROWS, to_multiset, create_documents_df
from tests.support import plan, read_table_rows
from tillroll.llm import queries
from tillroll.llm.pii import find_candidate_spans, detect_pii, train
from tillroll.llm.weak_supervision import fit


def digits(value):
    return [int(c) for c in value if c.isdigit()]


def is_card(value):
    luhn_terms = [d * (1 + i % 2) for i, d in enumerate(reversed(digits(value)))]
    return (
        16 <= len(luhn_terms) <= 19
        and sum(x // 10 + x % 10 for x in luhn_terms) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def find_high_confidence_spans(text):
    candidates = (
        (k, m, is_valid)
        for k, (regex, is_valid) in RULES.items()
        for m in re.finditer(regex, text or "")
    )
    return tuple(
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    )


def values(result):
    return [
        [(span.kind, span.value) for span in row.spans]
        for row in sorted(result.collect())
    ]


def test_high_confidence_spans_match_brute_force_on_fuzzed_text(spark, cluster_like):
    rng = random.Random(0)
    fragments = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        "-",
        " ",
        "+",
        "(",
        "é",
        "\U0001f600",
        "\n",
        "٣",
        "0",
        "7",
    ]
    fragments += [
        "255",
        "256",
        "1.2.",
        "0000000000009.",
        "+44 20",
        "4539 1488 0343 6467",
        "12345678",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 60)))) for i in range(1500)
    ]
    rows += [*EDGE_CASE_ROWS, *[(None, "x@y.z 1.1.1.1")] * 2, (1, "a@b.c_d@e.f")]
    actual = Counter(
        (row.doc_id, tuple(span[:3] for span in row.spans if span.certain))
        for row in detect_pii(create_documents_df(spark, rows)).collect()
    )
    assert actual == Counter((i, find_high_confidence_spans(text)) for i, text in rows)


def test_long_runs_and_many_matches_take_linear_time(spark):
    runs = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "1." * 9 + "A" * 300_000,
        "+1" * 150_000,
    ]
    texts = [f"{run}\n x@y.z" for run in runs] + [
        "x@" + "y." * 100_000 + "z",
        "x@y.z " * 30_000,
    ]
    email_spans = F.filter("spans", lambda span: span["kind"] == "email")
    result = detect_pii(create_documents_df(spark, list(enumerate(texts))))
    summary_df = result.select(
        "doc_id", size(email_spans), element_at(email_spans, -1)["end"]
    )
    assert to_multiset(summary_df) == Counter(
        (i, t.count("@"), len(t.rstrip())) for i, t in enumerate(texts)
    )


def test_weak_supervision_extends_strict_patterns_without_false_positives(spark):
    cases = {
        "Write to kim [at] shop [dot] org.": [("email", "kim [at] shop [dot] org")],
        "Amex card 3782 822463 10005": [("card", "3782 822463 10005")],
        "Please call (415) 555-0132 today": [("phone", "(415) 555-0132")],
        "Call +1 (415) 555-0132": [("phone", "+1 (415) 555-0132")],
        "SSN: 219-09-9999": [("national_id", "219-09-9999")],
        "to DE89 3704 0044 0532 0130 00.": [("iban", "DE89 3704 0044 0532 0130 00")],
        "Dear Ana Quendt, born 1980-02-29": [
            ("name", "Ana Quendt"),
            ("birth_date", "1980-02-29"),
        ],
        "who lives at 12 Quince Street": [("address", "12 Quince Street")],
        "the client 2a02:8070::1f4": [("ip", "2a02:8070::1f4")],
        "Order 415-555-0132 left New York on 2024-01-02 at 10:30:15": [],
        "4539148803436468 and ab378282246310005cd": [],
    }
    assert values(
        detect_pii(create_documents_df(spark, list(enumerate(cases))))
    ) == list(cases.values())


def test_classifier_learns_context_not_covered_by_labeling_functions(spark):
    rng = random.Random(1)
    first_names = [
        "Maria",
        "John",
        "Olga",
        "Peter",
        "Anna",
        "Juan",
        "Wei",
        "Tavish",
        "Orsolya",
    ]
    prefixes = ["signed", "a"]
    texts = [
        f"{rng.choice(prefixes)} witness {rng.choice(first_names)} Quendt"
        for _ in range(400)
    ]
    texts += ["we bought Plum Jam"] * 400
    classifier = train(
        find_candidate_spans(create_documents_df(spark, list(enumerate(texts))))
    )
    unseen_df = create_documents_df(
        spark, [(1, "the witness Zork Blatt"), (2, "they bought Zork Blatt")]
    )
    assert values(detect_pii(unseen_df, classifier)) == [[("name", "Zork Blatt")], []]


def test_frequent_candidates_are_not_flagged_without_positive_vote(spark):
    texts = [f"{word} Blah Blah" for word in ("so", "or", "if") for _ in range(1000)]
    texts += (
        ["andThe The"] * 300 + ["Dear Maria Quendt"] + ["DE89370400440532013000"] * 3000
    )
    actual = values(detect_pii(create_documents_df(spark, list(enumerate(texts)))))
    assert (
        actual
        == [[]] * 3300 + [[("name", "Maria Quendt")]] + [[("iban", texts[-1])]] * 3000
    )


def test_label_model_estimates_accuracies_without_ground_truth(spark):
    rng = random.Random(2)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.75, "d": 0.5}
    true_labels = [rng.choice([-1, -1, 1]) for _ in range(30_000)]
    label_matrix = [
        [y if rng.random() < p else -y for p in accuracies.values()]
        for y in true_labels
    ]
    rows = [[0, 0, False, *votes] for votes in label_matrix]
    votes_df = spark.createDataFrame(
        rows, ["pattern", "context", "certain", *accuracies]
    )
    priors = dict.fromkeys(accuracies, ((0.7, 0.01, 0.29), (0.29, 0.01, 0.7)))
    rates = fit(votes_df, priors, patterns=1, contexts=1).rates[0]
    assert abs(rates[:, 1, 2] - list(accuracies.values())).max() < 0.04


def test_empty_input_has_no_spans_and_candidate_plan_has_no_python_udfs(
    spark, small_data
):
    assert detect_pii(create_documents_df(spark, [])).collect() == []
    candidates_df = find_candidate_spans(
        spark.read.parquet(f"{small_data}/documents.parquet")
    )
    assert not re.search("Python|Pandas|Arrow", plan(candidates_df))


def test_query_matches_brute_force_with_few_false_positives(spark, medium_data):
    result = {
        row.doc_id: row for row in queries.pii_spans(spark, medium_data).collect()
    }
    docs = read_table_rows(medium_data, "documents")
    n_false_positives = 0
    for doc in docs:
        spans, row = find_high_confidence_spans(doc["text"]), result[doc["doc_id"]]
        expected_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        n_false_positives += bool(row.spans and not expected_spans)
    assert len(result) == len(docs) and n_false_positives <= 0.005 * len(docs)
