"""Row hashes and hash-based pseudorandom numbers that are deterministic across retries and reruns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in the open interval (0, 1), determined only by the seed and column values."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )


def null_mask(columns: Sequence[str]) -> Column:
    """Return a bitmask with a bit set for each null column; the first column is the most significant bit."""
    bits = [
        f"shiftleft(bigint(`{name}` IS NULL), {position})"
        for position, name in enumerate(reversed(columns))
    ]
    return expr(" | ".join(bits))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a cheap 64-bit row hash. ``xxhash64`` skips nulls, so the null mask is hashed too."""
    return xxhash64(*columns, null_mask(columns))


def fingerprint(schema: StructType) -> Column:
    """Return a 32-byte SHA-256 digest of the schema's columns, for comparing rows for equality."""
    # Adding 0.0 normalizes -0.0 to 0.0, so that equal values get the same digest.
    columns = [
        (
            (col(field.name) + 0.0).alias(field.name)
            if field.dataType == DoubleType()
            else field.name
        )
        for field in schema
    ]
    row_json = to_json(
        struct(columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    return unhex(sha2(row_json, 256))
