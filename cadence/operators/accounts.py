"""Groups of accounts that play the same songs at the same minutes, a sign of scripted plays.

An account's marks are its distinct (song, minute) pairs. Two accounts are
linked if they share enough marks in number and in proportion. No pair is
missed, and few others are compared: an account only looks for partners by its
rarest marks, as many as two linked accounts can't avoid sharing one of.
Ordinary listeners are alone with most of their marks, so they meet nobody.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.colisten import connected_components

MARK = ["song_id", "minute"]


def account_marks(plays: DataFrame) -> DataFrame:
    """Distinct user_id, song_id and minute (wall-clock minutes since 1970) of plays that have all three."""
    day, ts = F.date_diff(F.to_date("timestamp"), F.lit("1970-01-01").cast("date")), F.col("timestamp")
    minute = day.cast("bigint") * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return plays.dropna(subset=["user_id", "song_id", "timestamp"]).select("user_id", "song_id", minute.alias("minute")).distinct()


def _with_peers(accounts: DataFrame, min_share: float) -> DataFrame:
    """Accounts whose number of marks another account comes near enough to share ``min_share`` of both.

    Sizes are counted in classes, each reaching up to 1 / min_share times its
    smallest size, so that linked accounts are in the same or in neighbouring
    classes. This drops accounts far busier than all others.
    """
    size_class = F.floor(F.ln("marks") / F.lit(-math.log(min_share)) + 1e-9)
    classed = accounts.withColumn("_class", size_class)
    near = F.explode(F.array(*[F.col("_class") + step for step in (-1, 0, 1)]))
    counts = classed.groupBy("_class").agg(F.count(F.lit(1)).alias("_n"))
    # A few dozen classes at most: their number grows with the logarithm of the largest size.
    peers = counts.select(near.alias("_class"), "_n").groupBy("_class").agg(F.sum("_n").alias("_n")).where(F.col("_n") > 1)
    return classed.join(F.broadcast(peers), "_class", "left_semi").drop("_class")


def linked_accounts(marks: DataFrame, accounts: DataFrame, min_shared: int, min_share: float) -> DataFrame:
    """Pairs src < dst of ``accounts`` (user_id, marks) sharing ``min_shared`` marks and ``min_share`` of all marks of both."""
    able = _with_peers(accounts, min_share)
    held = marks.join(able, "user_id")
    holders = held.groupBy(*MARK).agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > 1)
    shared = held.join(holders, MARK).checkpoint(eager=True)
    # Rarest marks first, in one order for all accounts; marks without another holder come before all others.
    order = Window.partitionBy("user_id").orderBy("holders", F.xxhash64(*MARK), *MARK)
    alone = F.col("marks") - F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    needed = F.greatest(F.lit(min_shared), F.ceil(F.col("marks") * min_share))
    probes = shared.withColumn("_place", alone + F.row_number().over(order)).where(F.col("_place") <= F.col("marks") - needed + 1)

    def side(df: DataFrame, user: str, size: str, *keep: str) -> DataFrame:
        return df.select(*MARK, F.col("user_id").alias(user), F.col("marks").alias(size), *keep)

    near = F.least("size1", "size2") >= F.greatest("size1", "size2") * min_share
    met = side(probes, "src", "size1").join(side(probes, "dst", "size2"), MARK).where((F.col("src") < F.col("dst")) & near)
    pairs = met.select("src", "dst", "size1", "size2").distinct()
    first = pairs.join(shared.select(F.col("user_id").alias("src"), *MARK), "src")
    both = first.join(shared.select(F.col("user_id").alias("dst"), *MARK), ["dst", *MARK])
    common = F.col("common")
    enough = (common >= min_shared) & (common >= (F.col("size1") + F.col("size2") - common) * min_share)
    return both.groupBy("src", "dst", "size1", "size2").agg(F.count(F.lit(1)).alias("common")).where(enough).select("src", "dst")


def coordinated_accounts(plays: DataFrame, min_shared: int = 10, min_share: float = 0.5) -> DataFrame:
    """One row per account linked to another: user_id, group_id, accounts and marks.

    Two accounts are linked if they share at least ``min_shared`` marks and
    these are at least ``min_share`` of all marks that either has. Accounts
    linked directly or through others form a group, named by its lowest
    user_id. Repeated plays add nothing; plays without a listener, song or time
    are left out.
    """
    marks = account_marks(plays).checkpoint(eager=True)

    def digest(salt: int) -> Column:
        return F.bit_xor(F.xxhash64(F.lit(salt), *MARK))

    sizes = marks.groupBy("user_id").agg(F.count(F.lit(1)).alias("marks"), digest(1).alias("_d1"), digest(2).alias("_d2"))
    # Accounts with the very same marks are linked to the lowest of them, which alone looks for others.
    same = Window.partitionBy("marks", "_d1", "_d2")
    sizes = sizes.where(F.col("marks") >= min_shared).withColumn("lowest", F.min("user_id").over(same)).drop("_d1", "_d2").checkpoint(eager=True)
    copies = sizes.where("lowest < user_id").select(F.col("lowest").alias("src"), F.col("user_id").alias("dst"))
    links = linked_accounts(marks, sizes.where("lowest = user_id").select("user_id", "marks"), min_shared, min_share)
    edges = links.unionByName(copies).checkpoint(eager=True)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(ends, edges).select(F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    members = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    return groups.join(members, "group_id").join(sizes, "user_id").select("user_id", "group_id", "accounts", "marks")
