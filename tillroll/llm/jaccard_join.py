"""An exact self-join of documents on the Jaccard similarity of their word shingles."""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    first,
    inline,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.arrays import (
    sizes_to_offsets,
    distinct,
    find_run_offsets,
    slice_batches,
)
from tillroll.llm.components import connected_components
from tillroll.llm.count_min import DocumentBlocks, SketchSize, magnitudes
from tillroll.llm.documents import with_row_key, split
from tillroll.llm.prefix_signatures import PrefixScheme
from tillroll.llm.words import TokenizedBatch
from tillroll.plans.joins import join_lookup, salted_join
from tillroll.plans.staging import stage

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "words": pa.binary(),
        "outline": pa.struct(dict.fromkeys(("low", "high", "allowance"), pa.int64())),
        "signatures": pa.list_(pa.int64()),
        "largest_partners": pa.list_(pa.int64()),
    }
)
_PIVOT_GROWTH = 16


class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have similarity >= ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lower-cased. A text with fewer than ``width``
    words forms one shingle. Null or blank texts and rows with a null id never match. Rows that
    share an id form a single node with the edges of all their texts.

    Shingles are ranked by frequency using a corpus-wide count-min sketch. Candidates come from a
    join on token-combination prefix signatures and are verified against the actual words. Exact
    duplicates are removed first, so each distinct text is processed once, under its smallest id.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        class_starts: tuple[int, ...] = PrefixScheme.class_starts,
        size: SketchSize = SketchSize(),
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle holds at least one word, and a threshold lies in (0, 1]"
            )
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        scheme = PrefixScheme(self._threshold, class_starts)
        self._profiles = stage(_profiles(DocumentBlocks(docs, size), width, scheme))
        profile_cols = (
            "n_shingles",
            "words",
            "outline",
            "signatures",
            "largest_partners",
        )
        by_digest = self._profiles.where(col("words").isNotNull()).groupBy("digest")
        self._texts = stage(
            by_digest.agg(
                F.min("doc_id").alias("node"),
                *[first(c).alias(c) for c in profile_cols],
            )
        )

    def copies(self) -> DataFrame:
        """Map each exact duplicate's ``doc_id`` to its ``representative`` (smallest) id."""
        members = self._profiles.where(col("digest").isNotNull()).select(
            "doc_id", "digest"
        )
        representatives = self._texts.select(
            "digest", col("node").alias("representative")
        )
        joined = join_lookup(members, representatives, ["digest"])
        return joined.where("doc_id != representative").select(
            "doc_id", "representative"
        )

    def pairs(self) -> DataFrame:
        """Return matching representatives as ``doc_id`` < ``other_id`` with their ``similarity``.

        Output is quadratic in the size of a near-duplicate cluster; ``components`` avoids this.
        """
        pairs = _generate_candidate_pairs(
            stage(self._entries().withColumn("is_pivot", lit(True)))
        )
        edges = self._verified(pairs).toDF("doc_id", "other_id", "similarity")
        return edges.groupBy("doc_id", "other_id").agg(
            F.max("similarity").alias("similarity")
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id) per row.

        Each iteration compares a few pivots per signature with that signature's nodes in other
        components, then drops those pivots. A signature is finished once its nodes are in one
        component or cannot be similar. A near-duplicate cluster thus needs about one comparison per
        member, while the growing pivot count ensures no pair of separate components is missed.
        """
        entries, n_pivots = self._entries(), 0
        roots = stage(self.copies().toDF("node", "root"))
        unresolved = stage(_select_cross_component_entries(entries, n_pivots))
        while True:
            edges = stage(self._verified(_generate_candidate_pairs(unresolved)))
            roots = connected_components(
                roots.union(edges.select("node", "pivot_node"))
            )
            entries = unresolved.where("NOT is_pivot").join(roots, "node", "left")
            entries = entries.withColumn("component", coalesce("root", "node"))
            n_pivots = max(1, n_pivots) * _PIVOT_GROWTH
            unresolved = stage(
                _select_cross_component_entries(
                    entries.drop("root", "is_pivot"), n_pivots
                )
            )
            if unresolved.isEmpty():
                break
        joined = self._profiles.join(roots, col("doc_id") == col("node"), "left")
        component_id = coalesce("root", "doc_id").alias("component_id")
        return joined.select("doc_id", "n_shingles", component_id)

    def _entries(self) -> DataFrame:
        exploded_signatures = inline(arrays_zip("signatures", "largest_partners"))
        return self._texts.select(
            "node",
            col("node").alias("component"),
            col("n_shingles").alias("size"),
            "outline",
            exploded_signatures.alias("signature", "largest_partner"),
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        width, threshold = self._width, self._threshold

        def filter_by_similarity(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            @lru_cache(maxsize=4)
            def build_shingles(text: bytes) -> set[tuple[bytes, ...]]:
                words = text.split()
                return set(
                    zip(*(words[offset:] for offset in range(min(width, len(words)))))
                )

            for batch in slice_batches(batches, "words"):
                intersection_sizes, union_sizes = np.zeros((2, len(batch)), np.int64)
                for row, texts in enumerate(zip(batch["words"], batch["pivot_words"])):
                    left, right = (build_shingles(text.as_py()) for text in texts)
                    intersection_sizes[row] = len(left & right)
                    union_sizes[row] = len(left) + len(right) - intersection_sizes[row]
                scored = batch.select(["node", "pivot_node"])
                scored = scored.append_column(
                    "similarity", pa.array(intersection_sizes / union_sizes)
                )
                yield scored.filter(
                    intersection_sizes * threshold.denominator
                    >= union_sizes * threshold.numerator
                )

        pairs = stage(pairs)
        texts = self._texts.select("node", "words")
        with_node_text = salted_join(pairs, texts, ["node"])
        pivot_texts = texts.toDF("pivot_node", "pivot_words")
        with_both_texts = salted_join(
            with_node_text, pivot_texts, ["pivot_node"], count_keys_in=pairs
        )
        return with_both_texts.mapInArrow(
            filter_by_similarity, "node long, pivot_node long, similarity double"
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``JaccardJoin`` component, with all its columns.

    If several rows share that id, the one whose text sorts last is kept. Rows with no words or a
    null id never match, so they are kept.
    """
    components = (
        JaccardJoin(docs, width, threshold).components().where("doc_id IS NOT NULL")
    )
    id_counts = components.groupBy(
        col("doc_id").alias("row_key"), "component_id"
    ).count()
    duplicate_keys = stage(id_counts.where("row_key != component_id OR count > 1"))
    affected, unaffected = split(
        with_row_key(docs).withColumn("row_key", col("doc_id")), duplicate_keys
    )
    repeated_roots = affected.join(
        duplicate_keys.where("row_key = component_id"), "row_key", "left_semi"
    )
    deduplicated = repeated_roots.groupBy("row_key").agg(
        max_by("document", "text").alias("document")
    )
    return (
        unaffected.select("document")
        .union(deduplicated.select("document"))
        .select("document.*")
    )


def _profiles(blocks: DocumentBlocks, width: int, scheme: PrefixScheme) -> DataFrame:
    """Compute each row's distinct shingle count. Rows that may have a match also get a digest of
    their words, and the smallest id per digest and block gets the words and their signatures.
    """

    def count_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.sort(np.concatenate(_build_shingle_sets(block, width)))
        offsets = find_run_offsets(tokens)
        return tokens[offsets[:-1]], np.diff(offsets)

    def build_profiles(block: pa.Table, estimates: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        shingle_sets = _build_shingle_sets(block, width)
        token_indices = np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]
        ranks_by_doc = np.split(
            magnitudes(estimates)[token_indices],
            sizes_to_offsets(list(map(len, shingle_sets)))[1:-1],
        )
        doc_ids = block["doc_id"].to_pylist()
        rows = []
        seen_digests = set()
        for doc_id, text, tokens, ranks in zip(
            doc_ids, block["text"], shingle_sets, ranks_by_doc
        ):
            rows.append(row := {"doc_id": doc_id, "n_shingles": len(tokens)})
            if doc_id is None or not scheme.may_have_partner(ranks):
                continue
            words = b" ".join(text.as_buffer().to_pybytes().lower().split())
            row["digest"] = hashlib.sha256(words).digest()
            if row["digest"] not in seen_digests:
                seen_digests.add(row["digest"])
                signatures = scheme.signatures(tokens, ranks)
                row.update(words=words, outline=scheme.outline(tokens, ranks))
                row.update(
                    signatures=[*signatures], largest_partners=[*signatures.values()]
                )
        return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)

    return blocks.revisit(
        blocks.estimate(count_shingles),
        build_profiles,
        from_arrow_schema(_PROFILE_SCHEMA),
    )


def _build_shingle_sets(block: pa.Table, width: int) -> list[np.ndarray]:
    shingle_sets = []
    for batch in slice_batches(block.to_batches()):
        words = TokenizedBatch(pc.ascii_lower(batch["text"]))
        widths = np.minimum(words.counts, width)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        hashes = words.run_hashes(words.first(counts), np.repeat(widths, counts))
        shingle_sets += map(distinct, np.split(hashes, sizes_to_offsets(counts)[1:-1]))
    return shingle_sets


def _select_cross_component_entries(entries: DataFrame, n_pivots: int) -> DataFrame:
    """Select entries that may still connect two components. For each signature, ``is_pivot`` flags
    its most typical node and a sample of about ``n_pivots`` from outside its largest component.
    """
    size_ratio = col("largest_partner") / col("size")
    pivot_priority = struct(
        size_ratio.alias("room"), (-col("size")).alias("brevity"), "node"
    )
    component_stats = entries.groupBy("signature", "component").agg(
        count("*").alias("holders"),
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest"),
        F.max(pivot_priority).alias("typical"),
    )
    signature_stats = component_stats.groupBy("signature").agg(
        (F.sum("holders") - F.max("holders")).alias("outsiders"),
        F.max(struct("holders", "component"))["component"].alias("main"),
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
        F.max("typical")["node"].alias("typical"),
    )
    uniform_hash = shiftrightunsigned(xxhash64("node"), 11) / 2**53
    is_sampled = (col("component") != col("main")) & (
        uniform_hash * col("outsiders") < n_pivots
    )
    joined = salted_join(entries, signature_stats.where("outsiders > 0"), ["signature"])
    size_filtered = joined.where("smallest <= largest_partner AND size <= largest")
    is_pivot = is_sampled | (col("node") == col("typical"))
    return size_filtered.select(*entries.columns, is_pivot.alias("is_pivot"))


def _generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Join nodes to other components' pivots on signature, then apply size and bitmap filters."""
    pivots = entries.where("is_pivot").select("signature", struct("*").alias("other"))
    candidates = salted_join(entries, pivots, ["signature"], salt_by=["node"]).where(
        """component != other.component AND (NOT is_pivot OR node < other.node)
        AND size <= other.largest_partner AND other.size <= largest_partner
        AND bit_count(outline.low ^ other.outline.low)
            + bit_count(outline.high ^ other.outline.high)
            <= outline.allowance + other.outline.allowance"""
    )
    return candidates.select("node", col("other.node").alias("pivot_node")).distinct()
