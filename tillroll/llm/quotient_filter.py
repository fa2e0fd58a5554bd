"""Counting quotient filters, built per partition and merged by shard."""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.arrays import find_run_offsets
from tillroll.plans.parallelism import get_shuffle_partitions

_LOAD_FACTOR = 0.95
_SCHEMA = (
    "shard int, remainder_bits int, occupied binary, run_ends binary, remainders binary, "
    "counts binary"
)


class QuotientFilter(NamedTuple):
    """A multiset of 64-bit fingerprints.

    A fingerprint's high bits (the quotient) select its home slot, so only the remainder is stored.
    Remainders with the same quotient form a sorted run that starts at the home slot or right after
    the previous run. The n-th set bit in ``occupied`` corresponds to the n-th in ``run_ends``, so
    fingerprints can be reconstructed in order and filters of any size can be merged losslessly.
    """

    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray) -> "QuotientFilter":
        """Build a filter from sorted, non-empty ``fingerprints``, summing counts of duplicates."""
        run_starts = find_run_offsets(fingerprints)[:-1]
        fingerprints = fingerprints[run_starts]
        counts = np.add.reduceat(counts, run_starts)
        remainder_bits = 64 - int(len(run_starts) / _LOAD_FACTOR).bit_length()
        quotients = (fingerprints >> np.uint64(remainder_bits)).astype(np.int64)
        rank = np.arange(len(quotients))
        slots = rank + np.maximum.accumulate(quotients - rank)
        occupied, run_ends = np.zeros((2, slots[-1] + 1), bool)
        occupied[quotients] = True
        run_ends[slots[find_run_offsets(quotients)[1:] - 1]] = True
        remainders, counters = np.zeros((2, slots[-1] + 1), np.uint64)
        remainders[slots] = fingerprints & np.uint64(2**remainder_bits - 1)
        counters[slots] = counts
        arrays = np.packbits(occupied), np.packbits(run_ends), remainders, counters
        return cls(remainder_bits, *(array.tobytes() for array in arrays))

    @classmethod
    def merge(cls, filters: Iterable["QuotientFilter"]) -> "QuotientFilter":
        """Merge ``filters`` into one, using a stable sort to merge their already sorted entries."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        return cls.of(fingerprints[order], counts[order])

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order and their counts."""
        occupied, run_ends = (
            np.unpackbits(np.frombuffer(bits, np.uint8))
            for bits in (self.occupied, self.run_ends)
        )
        counts = np.frombuffer(self.counts, np.uint64)
        slots = np.flatnonzero(counts)
        quotients = np.flatnonzero(occupied)[
            np.searchsorted(np.flatnonzero(run_ends), slots)
        ]
        high_bits = quotients.astype(np.uint64) << np.uint64(self.remainder_bits)
        return (
            high_bits | np.frombuffer(self.remainders, np.uint64)[slots],
            counts[slots],
        )


def find_duplicate_fingerprints(
    df: DataFrame, per_filter: int = 2_000_000
) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once in the materialized ``df``.

    Each build or merge task holds about ``per_filter`` fingerprints in memory. Duplicates share
    one slot and a counter, regardless of how many a partition contains.
    """
    num_shards = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(df.count() / per_filter)
    )

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints in _rebatch_fingerprints(batches, per_filter):
            shard_ids = (fingerprints % np.uint64(num_shards)).astype(np.int32)
            order = np.lexsort([fingerprints, shard_ids])
            starts = find_run_offsets(shard_ids[order])[:-1]
            parts = np.split(fingerprints[order], starts[1:])
            bits, *fields = zip(
                *(QuotientFilter.of(part, np.ones_like(part)) for part in parts)
            )
            columns = [
                shard_ids[order][starts],
                pa.array(bits, pa.int32()),
                *map(pa.array, fields),
            ]
            yield pa.record_batch(columns, ["shard", *QuotientFilter._fields])

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        filters = (
            QuotientFilter(**row) for row in shard.drop_columns("shard").to_pylist()
        )
        fingerprints, counts = QuotientFilter.merge(filters).entries()
        return pa.table({"fingerprint": fingerprints[counts > 1].view(np.int64)})

    filters_df = df.select("fingerprint").mapInArrow(build_filters, _SCHEMA)
    return filters_df.groupBy("shard").applyInArrow(
        find_shard_duplicates, "fingerprint long"
    )


def _rebatch_fingerprints(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        count += len(batch)
        if count >= batch_size:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)
