"""Document toxicity scoring with a factorization machine over hashed terms."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    lit,
    log,
    shiftrightunsigned,
    signum,
    when,
    xxhash64,
)

from tillroll.llm.arrays import (
    sizes_to_offsets,
    distinct,
    set_default_arrow_batch_size,
    find_run_offsets,
    slice_batches,
)
from tillroll.llm.documents import with_row_key
from tillroll.llm.factorization_machine import (
    FactorizationMachine,
    regularisation_scale,
    fit,
)
from tillroll.llm.words import TokenizedBatch
from tillroll.plans.staging import stage

THRESHOLD = 0.7

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Word prefixes are also used as terms, so the model generalises across forms of the same word.
_STEM_BYTES = (4, 5, 6, 7)
# A term is frequent in a text if it occurs more than once and at least once per this many words.
_FREQUENT_TERM_WORDS = 128
_FREQUENT_TERM_SALT = np.uint64(0x9E3779B8)
_SIGNIFICANCE_THRESHOLD = 25


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training sample settings.

    Up to ``sample_rows`` labelled rows are sampled by hash. Spark aggregates term counts to measure
    each term's association with the label. A single task then fits a weight for every term found
    in at least two rows, with no vocabulary size limit, and ``rank`` latent factors for each term
    eligible for pairwise interactions.
    """

    rank: int = 4
    sample_rows: int = 100_000
    steps: int = 1200


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with a binary presence feature for each of the hashed ``terms``."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic (bias only for null or empty text)."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            probabilities = [np.zeros(0)]
            for batch in slice_batches([pa.record_batch([texts], ["text"])]):
                indices = _lookup_term_indices(_hash_terms(batch["text"]), self.terms)
                rows = indices.value_parent_indices().to_numpy()
                features = indices.flatten().to_numpy()
                probabilities.append(
                    self.machine.evaluate(rows, features, len(batch))[0]
                )
            return pa.array(np.concatenate(probabilities))

        return toxicity(text)


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model using only the text of the ``docs`` that have ``labels`` (doc_id, toxic).

    Null ids and labels are ignored, and an id with multiple labels is toxic if any is positive.
    If there are no labelled rows, the model scores every text as 0.5.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    examples = stage(
        _build_training_examples(docs, _sample_labels(labels, config.sample_rows))
    )
    num_rows, num_toxic = examples.agg(count("*"), F.sum("toxic")).first()
    if not num_rows:
        empty_machine = FactorizationMachine(0.0, np.zeros(0), np.zeros((0, 0)))
        return ToxicityModel(np.zeros(0, np.int32), empty_machine)
    terms, signed_llr = _select_vocabulary(examples, num_rows, num_toxic)
    # Terms associated with toxicity get almost no regularisation. Terms associated with clean text
    # keep the full penalty because they tend to come from a single heavily duplicated document.
    penalties = (
        0.05
        + regularisation_scale(num_rows) * (7 / (np.maximum(signed_llr, 0) + 3)) ** 2
    )
    # Derived terms would add many spurious interactions, so only significant ones are eligible.
    interaction_mask = (terms % 2 == 0) | (signed_llr >= _SIGNIFICANCE_THRESHOLD)

    def index_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "terms"):
            yield batch.set_column(
                2, "terms", _lookup_term_indices(batch["terms"], terms)
            )

    def fit_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, offsets, labels = _concat_example_batches(batches)
        machine = fit(
            features,
            offsets,
            labels,
            penalties,
            interaction_mask,
            config.rank,
            config.steps,
        )
        params = np.concatenate(
            [[machine.bias], machine.weights, machine.factors.ravel()]
        )
        yield pa.record_batch({"numbers": [params.tobytes()]})

    indexed_examples = examples.mapInArrow(index_terms, examples.schema)
    sample = indexed_examples.orderBy("lot").limit(config.sample_rows).coalesce(1)
    params = np.frombuffer(
        sample.mapInArrow(fit_model, "numbers binary").collect()[0][0]
    )
    term_params = params[1:].reshape(1 + config.rank, len(terms))
    # Prune terms whose weight and factors are all zero, since they do not affect scores.
    is_active = term_params.any(axis=0)
    machine = FactorizationMachine(
        params[0], term_params[0, is_active], term_params[1:, is_active]
    )
    return ToxicityModel(terms[is_active], machine)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= ``threshold``, else 0)."""
    scored = _with_score(docs, model).select("doc_id", "score")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all input columns."""
    return (
        _with_score(docs, model).filter(col("score") < threshold).select("document.*")
    )


def _with_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    set_default_arrow_batch_size(docs.sparkSession)
    return with_row_key(docs).withColumn("score", model.score("text"))


def _hash_terms(texts: pa.Array) -> pa.ListArray:
    """Return distinct 32-bit hashes of each text's lowercased words (even) and derived terms (odd).

    Derived terms are stems, plus an extra term for each word or stem that is frequent in the text.
    The latter let the model distinguish sustained toxicity from one isolated word in a long text.
    """
    words = TokenizedBatch(pc.utf8_lower(texts), _SEPARATORS)
    shift = np.uint64(32)
    row_bits = np.repeat(np.arange(len(texts), dtype=np.uint64) << shift, words.counts)
    stems = [
        (row_bits | words.hashes(n, n) >> shift | 1)[words.lengths > n]
        for n in _STEM_BYTES
    ]
    keys = np.sort(np.concatenate([row_bits | words.hashes() >> 33 << 1, *stems]))
    run_offsets = find_run_offsets(keys)
    unique_keys = keys[run_offsets[:-1]]
    counts = np.diff(run_offsets)
    frequent_keys = unique_keys[
        (counts > 1)
        & (counts * _FREQUENT_TERM_WORDS >= words.counts[unique_keys >> shift])
    ]
    term_keys = distinct(
        np.concatenate([unique_keys, frequent_keys ^ _FREQUENT_TERM_SALT | 1])
    )
    offsets = term_keys.searchsorted(
        np.arange(len(texts) + 1, dtype=np.uint64) << shift
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), term_keys.astype(np.int32)
    )


def _lookup_term_indices(hashes: pa.ListArray, terms: np.ndarray) -> pa.ListArray:
    """Map each list of hashes to indices into ``terms``, dropping out-of-vocabulary hashes."""
    indices = pc.index_in(hashes.flatten(), value_set=pa.array(terms))
    offsets = hashes.offsets.to_numpy()
    new_offsets = np.searchsorted(
        pc.indices_nonzero(indices.is_valid()), offsets - offsets[0]
    )
    return pa.ListArray.from_arrays(new_offsets.astype(np.int32), indices.drop_null())


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``doc_id`` and ``toxic`` for up to ``max_rows`` ids with the smallest hashes."""
    labels_df = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean").cast("int")
    )
    labels_df = labels_df.toDF("doc_id", "toxic").dropna()
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    candidates = labels_df.filter(
        sample_key * labels_df.agg(approx_count_distinct("doc_id")).scalar()
        <= 2 * max_rows
    )
    return (
        candidates.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def _build_training_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return each sampled row's ``toxic`` label, hash sort key ``lot`` and hashed ``terms``."""

    def hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.set_column(2, "terms", _hash_terms(batch["text"]))

    joined = with_row_key(docs).join(broadcast(sampled_labels), "doc_id")
    labelled = joined.select("toxic", xxhash64("doc_id", "text").alias("lot"), "text")
    return labelled.mapInArrow(hash_terms, "toxic int, lot long, terms array<int>")


def _concat_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened terms, row offsets and labels. Terms share one buffer to avoid a copy."""
    features, sizes, labels = bytearray(), [], []
    for batch in batches:
        features += batch["terms"].flatten().to_numpy().tobytes()
        sizes += batch["terms"].value_lengths().to_pylist()
        labels += batch["toxic"].to_pylist()
    return (
        np.frombuffer(features, np.int32),
        sizes_to_offsets(np.array(sizes)),
        np.array(labels),
    )


def _select_vocabulary(
    examples: DataFrame, num_rows: int, num_toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the model's terms and their signed log-likelihood ratio (LLR) statistics.

    The statistic is negative for terms associated with clean text.
    """

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / total)).otherwise(0.0)
            for n in (positives, total - positives)
        )

    counts = examples.select("toxic", explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(count("*").alias("holders"), F.sum("toxic").alias("hits"))
    doc_freq = col("holders")
    toxic_freq = col("hits")
    split_ll = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        num_toxic - toxic_freq, num_rows - doc_freq
    )
    llr = 2 * (split_ll - log_likelihood(lit(num_toxic), lit(num_rows)))
    signed_llr = (signum(toxic_freq * num_rows - doc_freq * num_toxic) * llr).alias(
        "evidence"
    )
    vocabulary = (
        counts.filter(doc_freq > 1).select("term", signed_llr).toArrow().sort_by("term")
    )
    return vocabulary["term"].to_numpy(), vocabulary["evidence"].to_numpy()
