"""Licence detection by matching digests of canonicalised text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    left,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillroll.llm.documents import with_row_key
from tillroll.llm.known_licenses import LICENSE_CATEGORIES, known_licenses
from tillroll.plans.joins import join_lookup
from tillroll.plans.staging import stage

# Maps variant word stems to their canonical spelling.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}
# Require a symbol or year after "copyright", since wrapped licence lines can also start with it.
_COPYRIGHT_LINE_PATTERN = r"(?:copyright:? *(?:\(c\)|[©0-9<\[])|©|\(c\) *[0-9]).*"
_LIST_MARKER_PATTERN = r"(?:[0-9]{1,2}\.|[a-z0-9]\))[ \t]"
# A paragraph's leading characters are hashed into a fixed number of buckets.
_OPENING_CHARACTERS, _OPENINGS = 24, 2**16


def scan_licenses(
    docs: DataFrame, reference_licenses: DataFrame | None = None
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against ``reference_licenses``.

    Runs of consecutive paragraphs that start like a licence are also matched, up to the maximum
    paragraph count of any licence. This finds embedded licences, such as source file headers.

    Returns every row's ``doc_id``, its sorted ``licenses``, the strictest of their ``terms`` (null
    if none match) and ``is_license``, whether the full text is a licence. ``reference_licenses``
    has ``license_id``, ``terms`` and ``text`` columns, and defaults to ``known_licenses``. "All
    rights reserved" is reported only for documents with no licence.

    Matching ignores case, whitespace, punctuation, list markers, copyright lines and spelling
    variants. It is otherwise exact, so mentions and modified licences are not reported. Texts that
    are null or empty after canonicalisation never match. Duplicate rows get the same result.
    """
    reference_licenses = (
        known_licenses(docs.sparkSession)
        if reference_licenses is None
        else reference_licenses
    )
    license_texts = stage(
        _split_texts(reference_licenses, "license_id", "terms").filter("whole != ''")
    )
    license_digests = license_texts.select(_digest("whole"), "license_id", "terms")

    keyed_docs = with_row_key(docs)
    segments = concat(
        array("whole"), "paragraphs", _candidate_paragraph_runs(license_texts), "lines"
    )
    segment_digests = (
        _split_texts(keyed_docs, "row_key")
        .select("row_key", posexplode(array_distinct(segments)).alias("place", "unit"))
        .select("row_key", (col("place") == 0).alias("entire"), _digest("unit"))
    )
    strictness = struct(
        array_position(lit(list(LICENSE_CATEGORIES)), col("terms")), "terms"
    )
    matched_ids = collect_set("license_id")
    non_reserved_ids = collect_set(
        when(~col("terms").eqNullSafe("reserved"), col("license_id"))
    )
    matches = (
        join_lookup(segment_digests, stage(license_digests.distinct()), ["digest"])
        .groupBy("row_key")
        .agg(
            sort_array(
                when(size(non_reserved_ids) > 0, non_reserved_ids).otherwise(
                    matched_ids
                )
            ).alias("licenses"),
            F.max(strictness)["terms"].alias("terms"),
            bool_or("entire").alias("is_license"),
        )
    )
    return (
        keyed_docs.select("row_key")
        .join(matches, "row_key", "left")
        .select(
            "row_key.doc_id",
            coalesce("licenses", array()).alias("licenses"),
            "terms",
            coalesce("is_license", lit(False)).alias("is_license"),
        )
    )


def _split_texts(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Canonicalise each text into ``whole``, ``paragraphs`` and ``lines`` columns."""
    canonical = col("canonical")
    return texts.select(
        *passthrough_cols, _canonicalise("text").alias("canonical")
    ).select(
        *passthrough_cols,
        _flatten_lines(canonical).alias("whole"),
        array_remove(transform(split(canonical, "\n\n"), _flatten_lines), "").alias(
            "paragraphs"
        ),
        split(canonical, "\n").alias("lines"),
    )


def _candidate_paragraph_runs(license_texts: DataFrame) -> Column:
    """Return the runs of consecutive ``paragraphs`` that may match one of ``license_texts``."""
    prefix_buckets, max_paragraphs = (
        license_texts.filter(size("paragraphs") > 1)
        .agg(
            collect_set(_prefix_bucket(col("paragraphs")[0])), F.max(size("paragraphs"))
        )
        .first()
    )
    run_lengths = sequence(lit(2), lit(max_paragraphs or 2))

    def build_runs(paragraph: Column, index: Column) -> Column:
        runs = transform(
            run_lengths, lambda n: array_join(F.slice("paragraphs", index + 1, n), "")
        )
        return when(_prefix_bucket(paragraph).isin(prefix_buckets), runs).otherwise(
            array()
        )

    return flatten(transform("paragraphs", build_runs))


def _prefix_bucket(paragraph: Column) -> Column:
    return pmod(F.hash(left(paragraph, lit(_OPENING_CHARACTERS))), lit(_OPENINGS))


def _canonicalise(text_col: str) -> Column:
    """Reduce text to lower-case letters, digits and line breaks, and normalise its spelling."""
    ignored_pattern = rf"(?m)^[^\p{{L}}\p{{N}}\r\n]*?(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})"
    cleaned = replace(
        regexp_replace(lower(text_col), ignored_pattern, ""), lit("&"), lit("and")
    )
    canonical = regexp_replace(cleaned, r"[^\p{L}\p{N}\n]+", "")
    for variant, spelling in _SPELLING_VARIANTS.items():
        canonical = replace(canonical, lit(variant), lit(spelling))
    return canonical


def _flatten_lines(lines: Column) -> Column:
    """Remove line breaks and the "all rights reserved" that often follows a copyright line."""
    return replace(replace(lines, lit("allrightsreserved\n")), lit("\n"))


def _digest(text_col: str) -> Column:
    return sha2(text_col, 256).alias("digest")
