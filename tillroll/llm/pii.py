"""PII detection using weak supervision. Every pass over the texts is plain Spark SQL."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    left,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    rlike,
    sort_array,
    split,
    struct,
)

from tillroll.llm.documents import with_row_key
from tillroll.llm.pii_labelers import PRIOR_VOTE_RATES, KINDS, PATTERNS, labeler_votes
from tillroll.llm.weak_supervision import SpanClassifier, fit
from tillroll.plans.staging import stage

# The word before a span is hashed into this many buckets for use as a classifier feature.
_CONTEXT_BUCKETS = 512
_CONTEXT_CHARACTERS = 48


def detect_pii(
    docs: DataFrame, classifier: SpanClassifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id`` and its PII ``spans``, ordered by kind and start.

    A span has ``kind``, ``start``, ``end`` (zero-based code points, end exclusive), ``value``,
    ``score`` and ``certain``. Well-formed e-mail and IPv4 addresses, card numbers of 16 to 19
    digits and international phone numbers are marked certain and always included. Other candidates
    are included if they score at least ``threshold`` and are not nested in another span.

    If ``classifier`` is omitted, one is trained on the labeler votes for ``docs``. Null and empty
    texts have no spans, and duplicate rows get the same spans.
    """
    candidates = stage(find_candidate_spans(docs))
    scored = candidates.withColumn("score", (classifier or train(candidates)).score())
    accepted = scored.filter(col("certain") | (col("score") >= threshold))
    span_window = Window.partitionBy("row_key").orderBy("start", desc("end"), "pattern")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outer_spans = accepted.withColumn("reached", max_previous_end).filter(
        "certain OR end > coalesce(reached, 0)"
    )
    kind_index = lit([KINDS.index(pattern.kind) for pattern in PATTERNS])[
        col("pattern")
    ]
    kind = lit(list(KINDS))[kind_index].alias("kind")
    span = struct(kind, "start", "end", "value", "score", "certain")
    sorted_spans = sort_array(collect_list(struct(kind_index, span.alias("span"))))
    spans_by_row = outer_spans.groupBy("row_key").agg(
        sorted_spans["span"].alias("spans")
    )
    joined = with_row_key(docs).select("row_key").join(spans_by_row, "row_key", "left")
    return joined.select("row_key.doc_id", coalesce("spans", array()).alias("spans"))


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return each pattern's leftmost matches per distinct row, with offsets and labeler votes."""
    regexes = posexplode(lit([pattern.regex for pattern in PATTERNS])).alias(
        "pattern", "regex"
    )
    texts = (
        with_row_key(docs)
        .select("row_key", "text", regexes)
        .filter(rlike("text", "regex"))
    )
    values = posexplode(regexp_extract_all("text", "regex", 0)).alias("place", "value")
    with_gaps = texts.withColumn("gaps", split("text", col("regex")))
    gap_before, gap_after = (col("gaps")[col("place") + offset] for offset in (0, 1))
    matches = with_gaps.select("row_key", "pattern", "gaps", values).select(
        "row_key",
        "pattern",
        "place",
        "value",
        (length(gap_before) + length("value")).alias("advance"),
        right(gap_before, lit(_CONTEXT_CHARACTERS)).alias("before"),
        left(gap_after, lit(1)).alias("after"),
    )
    end = F.sum("advance").over(
        Window.partitionBy("row_key", "pattern").orderBy("place")
    )
    digits = regexp_replace("value", "[^0-9]+", "")
    with_votes = (
        matches.distinct()
        .withColumns({"end": end, "digits": digits})
        .withColumns(labeler_votes())
    )
    preceding_word = regexp_extract(lower("before"), r"(\p{L}+)\P{L}*\z", 1)
    is_certain_pattern = col("pattern").isin(
        [i for i, pattern in enumerate(PATTERNS) if pattern.certain]
    )
    return with_votes.select(
        "row_key",
        "pattern",
        (col("end") - length("value")).alias("start"),
        "end",
        "value",
        pmod(F.hash(preceding_word), lit(_CONTEXT_BUCKETS)).alias("context"),
        (is_certain_pattern & (col("well_formed") == 1)).alias("certain"),
        *PRIOR_VOTE_RATES,
    )


def train(candidates: DataFrame) -> SpanClassifier:
    """Train a span classifier on the labeler votes from ``find_candidate_spans``."""
    return fit(candidates, PRIOR_VOTE_RATES, len(PATTERNS), _CONTEXT_BUCKETS)
