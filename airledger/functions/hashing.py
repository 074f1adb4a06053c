"""128-bit hashes for use as keys. The collision risk is negligible even across trillions of values."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, count, lit, struct, xxhash64

_SEEDS = (1, 2)


def wide_hash(*cols: Column | str) -> Column:
    """Return a 128-bit row hash of the given columns as a struct of two 64-bit hashes."""
    return struct(
        *[xxhash64(lit(seed), *cols).alias(f"hash_{seed}") for seed in _SEEDS]
    )


def fingerprint(*cols: Column | str) -> Column:
    """Aggregate a set of distinct rows into a fixed-size struct of row count (``size``) and XORed hashes."""
    hashes = [
        bit_xor(xxhash64(lit(seed), *cols)).alias(f"hash_{seed}") for seed in _SEEDS
    ]
    return struct(count("*").alias("size"), *hashes)
