"""Spark expressions for SimHash fingerprints and multi-index Hamming blocking keys."""

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, shiftleft, shiftright

# Using 60 bits keeps the packed counters below clear of the sign bit, so sums cannot overflow.
BITS = 60
BLOCKS = 4
MAX_FEATURES = 63

_BLOCK_BITS = BITS // BLOCKS
_NIBBLE_ONES = int("1" * (BITS // 4), 16)
_BYTE_ONES = 0x0101010101010101


def simhash(hashes: str, max_features: int) -> Column:
    """Compute the bitwise majority of ``hashes``, an array of up to ``max_features`` elements.

    Spark interprets array lambdas, so the loop is unrolled to allow code generation. Each addition
    counts many bits at once: 15 features at a time in 4-bit counters, then their sums in 8-bit
    counters. The result is non-nullable so that joins do not recompute it for a null check.
    """
    if max_features > MAX_FEATURES:
        raise ValueError(f"A fingerprint takes at most {MAX_FEATURES} features")
    features = [f"coalesce(get({hashes}, {i}), 0L)" for i in range(max_features)]
    groups = [features[start : start + 15] for start in range(0, max_features, 15)]
    # Bias each 8-bit counter so that it reaches 64 exactly when the count is a majority.
    bias = f"(63 - shiftright(coalesce(size({hashes}), 0), 1)) * {_BYTE_ONES}L"
    bit_planes = []
    for bit in range(8):
        counts = [bias]
        for group in groups:
            nibbles = " + ".join(
                f"(shiftright({x}, {bit % 4}) & {_NIBBLE_ONES}L)" for x in group
            )
            counts.append(f"(shiftright({nibbles}, {bit & 4}) & {_BYTE_ONES * 15}L)")
        bit_planes.append(
            f"shiftleft(shiftright({' + '.join(counts)}, 6) & {_BYTE_ONES}L, {bit})"
        )
    return expr(" | ".join(bit_planes))


def block_keys(fingerprint: Column, family: Column) -> Column:
    """Return one join key per bit block. Only fingerprints of the same ``family`` share keys."""
    keys = []
    for block in range(BLOCKS):
        bits = shiftright(fingerprint, block * _BLOCK_BITS).bitwiseAND(
            2**_BLOCK_BITS - 1
        )
        keys.append(shiftleft(family.cast("long") * BLOCKS + block, _BLOCK_BITS) + bits)
    return array(*keys)


def probe_masks(radius: int) -> list[int]:
    """Return the XOR masks that probe-side keys need to match all fingerprints within ``radius``.

    If two fingerprints differ in at most ``radius`` bits, one of their blocks differs in at most
    ``radius // BLOCKS`` (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
    Hashing", 2012).
    """
    return [
        mask for mask in range(2**_BLOCK_BITS) if mask.bit_count() <= radius // BLOCKS
    ]
