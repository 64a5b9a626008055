"""A blocked Bloom filter for pre-filtering one side of a join, using only Spark SQL functions.

The filter is a table of 64-bit blocks. The low bits of a hash select the block and the high bits
select four bit positions within it, so a membership test is one lookup in a broadcast join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.operators.frames import aggregate

# Gives a false positive rate of about 1% with ten million keys.
BLOCKS = 1 << 21

_BIT_POSITION_SHIFTS = (40, 46, 52, 58)


def possibly_among(
    df: DataFrame, keys: DataFrame, key: str, n_blocks: int = BLOCKS
) -> DataFrame:
    """Keep rows whose `key`, a 64-bit hash, is in `keys`, plus a few false positives.

    Rows with a null key are dropped. `df` is not shuffled, and at most `n_blocks` rows are
    broadcast regardless of the number of keys.
    """
    block_expr = f"pmod({key}, {n_blocks:d}) AS _block"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {n}) & 63))" for n in _BIT_POSITION_SHIFTS
    )
    bloom = aggregate(
        keys.selectExpr(key, block_expr), ["_block"], _taken=f"bit_or({bitmask})"
    )
    joined = df.selectExpr("*", block_expr).join(F.broadcast(bloom), "_block")
    return joined.filter(f"(({bitmask}) & ~_taken) = 0").drop("_block", "_taken")
