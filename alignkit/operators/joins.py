"""Joins that fit the sizes of their sides: small ones broadcast after a check, hot keys split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.session import checkpoint_root

# Rows above which a side is left to the planner instead of being broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(small: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows.

    The count reads only as many rows as the bound plus one. Beyond the bound
    the side is returned unmarked and the planner joins it by shuffle (adaptive
    execution may still broadcast it from measured sizes).
    """
    fits = small.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(small) if fits else small


def join_totals(rows: DataFrame, totals: DataFrame, keys: str | list[str], how: str = "inner") -> DataFrame:
    """Join rows back to totals over the same rows, so that a key with very many rows is split over tasks.

    Totals computed within the join are partitioned by its keys already, and
    the planner then keeps each key in one task. Stored first, they are a table
    of their own, which adaptive execution can join to parts of a hot key.
    """
    checkpoint_root(rows.sparkSession)
    stored = totals.checkpoint()
    # A stored table keeps its columns' identities, which the rows share; aliases give it new ones.
    return rows.join(stored.select(*[F.col(name).alias(name) for name in stored.columns]), keys, how)


def first_distinct(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows for the ``n`` smallest distinct ``key`` values, one row per key.

    Rows sharing a key must be copies. Only key values cross the shuffle that
    finds the smallest ones; the chosen keys (at most ``n``) are broadcast back,
    so the wide rows of the rest of the table are never shuffled.
    """
    keys = df.select(key).distinct().orderBy(key).limit(n)
    return df.join(F.broadcast(keys), key).dropDuplicates([key])
