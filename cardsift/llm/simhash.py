"""Column expressions for SimHash fingerprints (Charikar, 2002) and multi-index Hamming search.

Each of a fingerprint's 64 bits is a majority vote on that bit across the feature hashes. Vote counters are
packed eight per long, one per byte, so aggregating the votes in a window takes just eight sums.

Two fingerprints within Hamming distance r differ by at most r // BLOCKS bits in at least one block
(Norouzi, Punjani and Fleet, 2012). One side is indexed under all such variants of its blocks, so an
equi-join on blocks finds every pair within the radius.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
)

VOTE_COLUMNS = [f"votes_{bit}" for bit in range(8)]
BLOCKS, BLOCK_BITS = 4, 16
# More features would overflow the highest counter into the sign bit.
MAX_FEATURES = 126

_BYTE_LSB_MASK = 0x0101010101010101


def votes(hashes: Sequence[Column]) -> list[Column]:
    """Build the ``VOTE_COLUMNS`` from feature hashes: byte j of column k counts the hashes with bit 8j + k set."""
    return [
        sum(
            shiftrightunsigned(value, bit).bitwiseAND(_BYTE_LSB_MASK)
            for value in hashes
        ).alias(name)
        for bit, name in enumerate(VOTE_COLUMNS)
    ]


def fingerprint(totals: Sequence[Column], n_features: Column) -> Column:
    """Compute the fingerprint from vote totals, biasing each counter so it reaches 64 only on a strict majority."""
    bias = (63 - shiftright(n_features, 1)).cast("long") * _BYTE_LSB_MASK
    bits = (
        shiftleft(shiftright(total + bias, 6).bitwiseAND(_BYTE_LSB_MASK), k)
        for k, total in enumerate(totals)
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def block_keys(value: Column, namespace: Column) -> Column:
    """Return an array of join keys, one per block. Keys match only within the same ``namespace``, a small integer."""

    def build_key(block: int) -> Column:
        bits = shiftrightunsigned(value, block * BLOCK_BITS).bitwiseAND(
            2**BLOCK_BITS - 1
        )
        return shiftleft(namespace.cast("long") * BLOCKS + block, BLOCK_BITS).bitwiseOR(
            bits
        )

    return array([build_key(block) for block in range(BLOCKS)])


def block_flip_masks(radius: int) -> list[int]:
    """Return the XOR masks that generate all variants of a block key with up to ``radius // BLOCKS`` bits flipped."""
    flip_positions = (
        bits
        for count in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in flip_positions]
