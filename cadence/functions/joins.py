"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest catalog, in rows, that operators broadcast to every executor.
# A catalog row is about 100 bytes, so the bound keeps a broadcast near 100 MB.
DEFAULT_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Each partition counts its own rows and ships one number.
    """
    return df.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it provably holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged and the join falls back to
    a shuffle join, where adaptive execution splits skewed keys.
    """
    if max_rows and max_rows > 0 and has_at_most(df, max_rows):
        return F.broadcast(df)
    return df


# Keys holding at least this share of the fact rows are joined by broadcast;
# there can be at most 1 / HOT_SHARE of them.
HOT_SHARE = 0.01


def hot_keys(fact: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """Distinct non-null values of ``key`` holding at least ``share`` of the rows of ``fact``.

    At most ``1 / share`` values can qualify, which bounds the result. The
    counts are combined map-side, so finding them costs one scan of the key.
    """
    keyed = fact.where(F.col(key).isNotNull())
    total = keyed.select(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(share) * total).select(key)


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, max_rows: int | None = DEFAULT_BROADCAST_ROWS,
                   share: float = HOT_SHARE, also: tuple[str, ...] = (), computed: bool = False) -> DataFrame:
    """Inner equi-join of a large ``fact`` with a dimension ``dim`` on ``key`` and the columns in ``also``.

    A dimension of at most ``max_rows`` rows is broadcast. A larger one is
    joined by shuffle, except for the hot keys of ``fact`` (each holding at
    least ``share`` of its rows): their fact rows stay where they are and
    meet the dimension rows of those keys by broadcast, so no task receives
    a hot key's rows. If the hot keys' dimension rows exceed ``max_rows``,
    the plain shuffle join is used and adaptive execution splits skew.
    The size probes run ``dim``: pass a table scan or a checkpointed frame,
    not an aggregation that would be computed twice. A shuffle join uses
    ``fact`` several times: say ``computed`` if it is an aggregation, and it
    is checkpointed first.
    """
    keys = [key, *also]
    if max_rows and has_at_most(dim, max_rows):
        return fact.join(F.broadcast(dim), keys)
    if computed:
        fact = fact.checkpoint(eager=True)
    # At most 1 / share rows; checkpointed so the four uses below read it instead of rescanning ``fact``.
    hot = F.broadcast(hot_keys(fact, key, share).checkpoint(eager=True))
    hot_dim = dim.join(hot, key, "left_semi")
    if not (max_rows and has_at_most(hot_dim, max_rows)):
        return fact.join(dim, keys)
    hot_part = fact.join(hot, key, "left_semi").join(F.broadcast(hot_dim), keys)
    cold_part = fact.join(hot, key, "left_anti").join(dim.join(hot, key, "left_anti"), keys)
    return hot_part.unionByName(cold_part)
