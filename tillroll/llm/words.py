"""Vectorised word tokenization and hashing for batches of texts."""

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    sizes_to_offsets,
    mix,
    pack_binary,
    places,
    unpack_binary,
)

WHITESPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class TokenizedBatch:
    """A batch of texts split into words on the ASCII ``separators``. Null texts have no words.

    Word indices are global to the batch: text ``i`` spans ``bounds[i]`` up to, but excluding,
    ``bounds[i + 1]``.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
    ):
        data, offsets = unpack_binary(texts)
        self._data = np.append(
            np.insert(data, offsets[1:], 32), np.full(8, 32, np.uint8)
        )
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(
            self._data.tobytes().translate(word_byte_table), bool
        )
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self._starts = edges[::2]
        self.lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(self._starts, offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.bounds)

    def hashes(self, seed: int = 1, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        salt = np.uint64(seed * _GOLDEN_RATIO_64 % 2**64)
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        acc = mix(blocks[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)] ^ salt)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offset = 8 * (places(tail_counts) + 1)
        tail_blocks = (
            blocks[self._starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(
            acc, word_idx, mix(tail_blocks ^ mix(offset.astype(np.uint64) + salt))
        )
        return mix(acc + lengths.astype(np.uint64))

    def run_hashes(
        self, starts: np.ndarray, sizes: np.ndarray | int, seed: int = 1
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each n-gram of ``sizes`` words, in O(1) per n-gram."""
        hashes = self.hashes(seed)
        base = (seed * _GOLDEN_RATIO_64 * 8 + 5) % 2**64
        powers, inverses = (
            np.cumprod(np.full(len(hashes), factor, np.uint64))
            for factor in (base, pow(base, -1, 2**64))
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
        return mix(
            (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverses[starts]
        )

    def first(self, counts: np.ndarray) -> np.ndarray:
        """Return the indices of the first ``counts[i]`` words of each text ``i``."""
        return np.repeat(self.bounds[:-1], counts) + places(counts)

    def joined(self, word_mask: np.ndarray) -> pa.Array:
        """Join each text's words selected by ``word_mask`` with single spaces."""
        starts = self._starts[word_mask]
        lengths = self.lengths[word_mask]
        bounds = sizes_to_offsets(word_mask)[self.bounds]
        buffer = self._data.copy()
        buffer[starts + lengths] = 32
        lengths += 1
        lengths[bounds[1:][np.diff(bounds) > 0] - 1] -= 1
        deltas = np.zeros(len(buffer), np.int8)
        deltas[starts] += 1
        deltas[starts + lengths] -= 1
        byte_mask = np.cumsum(deltas, dtype=np.int8).view(bool)
        return pack_binary(buffer[byte_mask], sizes_to_offsets(lengths)[bounds]).cast(
            pa.string()
        )
