"""A distributed count-min sketch over an entire corpus.

To distinguish one occurrence from two, the sketch must grow with the corpus, so it is too large to
collect or broadcast. It is sharded by hash range instead. Documents are partitioned into blocks,
and each block sends each shard a sparse partial sketch: for every distinct item, a 32-bit seed
that determines the item's counters, and the increment for them. Each shard merges the partial
sketches and returns a one-byte estimate per item to every block.

Counts are pre-aggregated per block, so even an item in every document is sent only once per block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, shiftrightunsigned, xxhash64

from tillroll.llm.arrays import (
    mix,
    pack_binary,
    release_memory,
    find_run_offsets,
    unpack_binary,
)
from tillroll.llm.documents import with_row_key
from tillroll.plans.parallelism import (
    get_shuffle_partitions,
    repartition_for_parallelism,
)

_CHUNK_SIZE = 2**16


@dataclass(frozen=True)
class SketchSize:
    """Sizing and partitioning settings for the sketch. These do not affect final results.

    A block covers ``block_bytes`` of text and needs about 40 times that in task memory. A shard
    counts the items in ``shard_bytes`` of text and needs about 6 times that. For a large corpus,
    raise both as far as executor memory allows, so that blocks shuffle fewer, larger rows.
    """

    block_bytes: int = 4 * 2**20
    shard_bytes: int = 12 * 2**20
    depth: int = 3
    counters_per_byte: float = 0.5


def split_by_shard(
    block: pa.Table, hashes: np.ndarray, num_shards: int, **columns: np.ndarray
) -> pa.Table:
    """Pack a block's ``columns``, aligned with its sorted ``hashes``, into one row per shard."""
    shard_ids = (
        (hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
    ).astype(np.int32)
    offsets = find_run_offsets(shard_ids)
    key_columns = {
        "shard": shard_ids[offsets[:-1]],
        "block": pa.repeat(block["block"][0], len(offsets) - 1),
    }
    return pa.table(
        key_columns
        | {name: pack_binary(values, offsets) for name, values in columns.items()}
    )


def magnitudes(estimates: pa.Table) -> np.ndarray:
    """Return ``ceil(log2(estimated count))`` for each item in a block.

    Counts are never underestimated until the counters saturate, so magnitude 0 means the item
    occurs exactly once. An item has the same magnitude in every block.
    """
    return unpack_binary(estimates.sort_by("shard")["magnitudes"])[0]


class DocumentBlocks:
    """Documents hash-partitioned into blocks by row key. Passes in one plan reuse the text shuffle."""

    def __init__(self, docs: DataFrame, size: SketchSize):
        keyed_df = with_row_key(docs)
        num_partitions = get_shuffle_partitions(docs.sparkSession)
        total_bytes = keyed_df.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
        num_blocks = max(num_partitions, math.ceil(total_bytes / size.block_bytes))
        self.shards = max(num_partitions, math.ceil(total_bytes / size.shard_bytes))
        self._depth = size.depth
        self._width = 1 + int(total_bytes / self.shards * size.counters_per_byte)
        block_id = (shiftrightunsigned(xxhash64("row_key"), 1) % num_blocks).cast("int")
        self._rows = repartition_for_parallelism(
            keyed_df.select(block_id.alias("block"), "doc_id", "text"), "block"
        )

    def estimate(
        self, count_items: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Build and merge per-block sketches, and return packed estimates for ``magnitudes``.

        ``count_items`` returns the sorted 64-bit hashes of a block's distinct items and their counts.
        Per-block counts saturate at 255.
        """
        num_shards = self.shards
        depth = self._depth
        width = self._width

        def build_sketch(block: pa.Table) -> pa.Table:
            hashes, counts = count_items(block)
            increments = np.minimum(counts, 255).astype(np.uint8)
            return split_by_shard(
                block,
                hashes,
                num_shards,
                seeds=hashes.astype(np.uint32),
                amounts=increments,
            )

        def merge_sketches(sketches: pa.Table) -> pa.Table:
            seeds, offsets = unpack_binary(sketches["seeds"], np.uint32)
            estimates = _estimate_counts(
                seeds, unpack_binary(sketches["amounts"])[0], depth, width
            )
            packed_magnitudes = pack_binary(
                np.ceil(np.log2(estimates)).astype(np.uint8), offsets
            )
            return sketches.select(["shard", "block"]).append_column(
                "magnitudes", packed_magnitudes
            )

        key_schema = "shard int, block int"
        sketches_df = self._rows.groupBy("block").applyInArrow(
            build_sketch, f"{key_schema}, seeds binary, amounts binary"
        )
        sketches_by_shard = repartition_for_parallelism(sketches_df, "shard").groupBy(
            "shard"
        )
        return sketches_by_shard.applyInArrow(
            merge_sketches, f"{key_schema}, magnitudes binary"
        )

    def revisit(
        self,
        results_df: DataFrame,
        process_block: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``results_df`` by block and apply ``process_block`` to each pair."""
        cogrouped = self._rows.groupBy("block").cogroup(results_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, rows: _release_memory_and_return(process_block(block, rows)),
            schema,
        )


def _estimate_counts(
    seeds: np.ndarray, increments: np.ndarray, depth: int, width: int
) -> np.ndarray:
    """Return each seed's minimum counter. Float counters saturate past 16 million and never wrap."""
    estimates = np.full(len(seeds), np.inf, np.float32)
    buckets = np.empty(len(seeds), np.uint32)
    chunks = [
        slice(start, start + _CHUNK_SIZE) for start in range(0, len(seeds), _CHUNK_SIZE)
    ]
    counters = np.empty(width, np.float32)
    for row in range(depth):
        counters.fill(0)
        for chunk in chunks:
            buckets[chunk] = mix(seeds[chunk] | np.uint64(row << 32)) % np.uint64(width)
            np.add.at(counters, buckets[chunk], increments[chunk].astype(np.float32))
        for chunk in chunks:
            estimates[chunk] = np.minimum(estimates[chunk], counters[buckets[chunk]])
    return estimates


def _release_memory_and_return(result: pa.Table) -> pa.Table:
    release_memory()
    return result
