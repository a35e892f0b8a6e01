"""Joining a large table to a per-key summary without hot-key tasks.

The summary side (one row per key) is broadcast when its measured size is
within bound. Otherwise both sides are joined on the key plus a salt: the
large side takes a salt from one of its columns, the summary side is copied
once per salt value, so even a key holding a third of all rows is spread
over ``salts`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000
SALTS = 32


def join_small(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "inner",
    salt_col: str | None = None,
    max_rows: int = BROADCAST_ROWS,
    salts: int = SALTS,
) -> DataFrame:
    """``big`` joined to ``small`` (unique on ``keys``)."""
    rows = small.count()
    if rows <= max_rows:
        return big.join(F.broadcast(small), keys, how)
    # The salt is a hash of row content, so a retried task routes every row
    # to the same partner partition as the first attempt did.
    salt_src = [F.col(salt_col)] if salt_col else [F.col(c) for c in big.columns]
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return salted_big.join(salted_small, keys + ["_salt"], how).drop("_salt")
