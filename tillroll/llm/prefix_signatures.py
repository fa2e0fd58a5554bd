"""Prefix filtering with token combinations: any two similar sets share at least one signature.

All sets use the same token order, rarest first. A rare token is a signature by itself. A frequent
token would generate too many candidate pairs, so the frequent classes use pairs or triples of
tokens as signatures, and the prefix is extended to compensate (Wang et al., "Local Similarity
Search for Unstructured Text", 2016).

A set that shares no k-combination of a class contains at most k - 1 of the prefix's tokens in that
class. The prefix ends once the implied number of missing tokens exceeds what the threshold allows.
Of two similar sets, the one whose prefix ends first therefore shares a signature with the other.

To limit the number of combinations, each class is hash-partitioned, with more partitions for larger
sets. Both sets must use the same partitioning, so a set generates signatures for every size band
that a smaller matching set could fall in.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class PrefixScheme:
    """Tokens of magnitude ``class_starts[i]`` and above form signatures of ``i + 2`` tokens."""

    threshold: Fraction
    class_starts: tuple[int, ...] = (6, 11)

    def may_have_partner(self, magnitudes: np.ndarray) -> bool:
        """Return False if the set is empty or none of its prefix tokens occur in another set."""
        return 0 < self._least_shared(len(magnitudes)) <= np.count_nonzero(magnitudes)

    def signatures(self, tokens: np.ndarray, magnitudes: np.ndarray) -> dict[int, int]:
        """Map each signature to the maximum size of a similar set that first matches on it.

        ``tokens`` are sorted hashes and ``magnitudes`` their frequency ranks. Rank 0 guarantees the
        token is unique to this set, so it counts towards the prefix but produces no signature.
        """
        size = len(tokens)
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        min_overlap = self._least_shared(size)
        n_shareable = int(np.count_nonzero(magnitudes))
        order = np.argsort(magnitudes, kind="stable")[size - n_shareable :]
        token_classes = np.searchsorted(self.class_starts, magnitudes[order], "right")
        ordered_tokens = list(zip(tokens[order].tolist(), token_classes.tolist()))
        max_size_by_signature: dict[int, int] = {}
        for n_partitions in {
            self._parts(band)
            for band in range(_size_band(min_overlap), _size_band(size) + 1)
        }:
            partitions = defaultdict(list)
            max_overlap = n_shareable
            for token, token_class in ordered_tokens:
                if token_class and n_partitions:
                    partition = partitions[token_class, token % n_partitions]
                    keys = [
                        token + sum(combination) + n_partitions
                        for combination in combinations(partition, token_class)
                    ]
                    partition.append(token)
                else:
                    keys = [token]
                max_match_size = (
                    max_overlap * (numerator + denominator) // numerator - size
                )
                for key in keys:
                    max_size_by_signature.setdefault(key % 2**63, max_match_size)
                max_overlap -= bool(keys)
                if max_overlap < min_overlap:
                    break
        return max_size_by_signature

    def outline(self, tokens: np.ndarray, magnitudes: np.ndarray) -> dict[str, int]:
        """Return a 128-bit parity bitmap of the set's shareable tokens, and its ``allowance``.

        Each differing bit implies a token found in only one of two sets, so the Hamming distance
        between similar sets is at most the sum of their allowances (Sandes et al., "Bitmap Filter",
        2017). This prunes most candidate pairs that overlap but fall below the threshold.
        """
        shareable_tokens = tokens[magnitudes > 0]
        parities = (
            np.bincount(
                (shareable_tokens % np.uint64(128)).astype(np.intp), minlength=128
            )
            % 2
        )
        low, high = np.packbits(parities).view(np.int64).tolist()
        max_differences = math.ceil(
            len(tokens) * (1 - self.threshold) / (1 + self.threshold)
        )
        return {
            "low": low,
            "high": high,
            "allowance": max_differences - len(tokens) + len(shareable_tokens),
        }

    def _least_shared(self, size: int) -> int:
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def _parts(self, band: int) -> int:
        """Return partitions per class; 0 (single-token signatures) if the prefix cannot extend."""
        min_size = 2**band
        extension = sum(range(len(self.class_starts) + 1)) or 1
        max_partitions = (math.ceil(min_size * self.threshold) - 1) // extension
        return min(max_partitions, 1 + math.floor(min_size * (1 - self.threshold)))


def _size_band(size: int) -> int:
    return size.bit_length() - 1
