"""Substring deduplication: remove passages that already occur in an earlier document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    find_run_offsets,
    unpack_binary,
)
from tillroll.llm.count_min import (
    DocumentBlocks,
    SketchSize,
    split_by_shard,
    magnitudes,
)
from tillroll.llm.words import TokenizedBatch
from tillroll.plans.parallelism import repartition_for_parallelism

_MAX_DOC_ID = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, sketch_size: SketchSize = SketchSize()
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words joined by
    spaces) for every row. Windows are matched against the original input, before any removal.

    The first pass merges count-min sketches of the windows. These never underestimate, so a window
    with an estimated count of one is unique. The second pass shuffles only the other windows, once
    per block, and groups them by 128-bit fingerprint.

    Null text has no words, and no words are removed from text shorter than the window. Repeats
    within one text, or across rows with the same id, do not trigger removal. Null ids sort last.
    """
    if window < 1:
        raise ValueError("A window holds at least one word")
    blocks = DocumentBlocks(docs, sketch_size)
    num_shards = blocks.shards

    def count_windows(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        windows = _Windows(block, window)
        return windows.high, windows.groups.sizes

    def select_candidates(block: pa.Table, estimates: pa.Table) -> pa.Table:
        windows = _Windows(block, window)
        indices = np.flatnonzero(magnitudes(estimates)).astype(np.int32)
        high, low, ids = (
            x[indices] for x in (windows.high, windows.low, windows.groups.first_ids)
        )
        return split_by_shard(
            block, high, num_shards, numbers=indices, high=high, low=low, ids=ids
        )

    def remove_duplicates(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        windows = _Windows(block, window)
        words = windows.words
        is_removed = windows.covered(unpack_binary(duplicates["numbers"], np.int32)[0])
        n_removed = np.diff(sizes_to_offsets(is_removed)[words.bounds])
        columns = [block["doc_id"], words.counts, n_removed, words.joined(~is_removed)]
        return pa.table(columns, ["doc_id", "n_words", "n_removed", "text"])

    candidates = blocks.revisit(
        blocks.estimate(count_windows),
        select_candidates,
        "shard int, block int, numbers binary, high binary, low binary, ids binary",
    )
    by_shard = repartition_for_parallelism(candidates, "shard").groupBy("shard")
    duplicates = by_shard.applyInArrow(
        _find_cross_block_duplicates, "block int, numbers binary"
    )
    return blocks.revisit(
        duplicates,
        remove_duplicates,
        "doc_id long, n_words long, n_removed long, text string",
    )


class _FingerprintGroups:
    """Sorted groups of equal fingerprints, with each group's size and minimum document id."""

    def __init__(self, high: np.ndarray, low: np.ndarray, ids: np.ndarray):
        self._ids, self._order = ids, np.argsort(high)
        offsets = find_run_offsets(sorted_high := high[self._order], low[self._order])
        if len(offsets) > len(find_run_offsets(sorted_high)):
            self._order = np.lexsort([low, high])
            offsets = find_run_offsets(sorted_high, low[self._order])
        self.examples = self._order[offsets[:-1]]
        self.sizes = np.diff(offsets)
        self.first_ids = np.minimum.reduceat(ids[self._order], offsets[:-1])

    def later(self, duplicate_groups: np.ndarray | None = None) -> np.ndarray:
        """Return a mask of entries above their group's minimum id or in ``duplicate_groups``."""
        group_mask = np.zeros(len(self.sizes), bool)
        if duplicate_groups is not None:
            group_mask[duplicate_groups] = True
        exceeds_min_id = self._ids[self._order] > np.repeat(self.first_ids, self.sizes)
        is_duplicate = np.empty(len(exceeds_min_id), bool)
        is_duplicate[self._order] = exceeds_min_id | np.repeat(group_mask, self.sizes)
        return is_duplicate


class _Windows:
    """A block's distinct sliding windows, indexed independently of row order."""

    def __init__(self, block: pa.Table, window: int):
        self.words = TokenizedBatch(block["text"])
        self._window = window
        counts = np.maximum(self.words.counts - window + 1, 0)
        self._starts = self.words.first(counts)
        high, low = (
            self.words.run_hashes(self._starts, window, seed) for seed in (1, 2)
        )
        ids = np.repeat(block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), counts)
        self.groups = _FingerprintGroups(high, low, ids)
        self.high, self.low = high[self.groups.examples], low[self.groups.examples]

    def covered(self, cross_block_duplicates: np.ndarray) -> np.ndarray:
        """Return a mask of words covered by in-block duplicates or ``cross_block_duplicates``."""
        starts = self._starts[self.groups.later(cross_block_duplicates)]
        deltas = np.zeros(self.words.bounds[-1] + 1, np.int32)
        deltas[starts] += 1
        deltas[starts + self._window] -= 1
        return np.cumsum(deltas[:-1]) > 0


def _find_cross_block_duplicates(candidates: pa.Table) -> pa.Table:
    """Return, per block, the indices of windows found in another block with a smaller doc id."""
    indices, offsets = unpack_binary(candidates["numbers"], np.int32)
    high, low = (
        unpack_binary(candidates[name], np.uint64)[0] for name in ("high", "low")
    )
    is_duplicate = _FingerprintGroups(
        high, low, unpack_binary(candidates["ids"], np.int64)[0]
    ).later()
    duplicates = pack_binary(
        indices[is_duplicate], sizes_to_offsets(is_duplicate)[offsets]
    )
    return pa.table({"block": candidates["block"], "numbers": duplicates})
