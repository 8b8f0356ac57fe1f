"""Influence of accounts in the network of reposts.

An account that reposts others passes its influence on to them, in proportion
to how many of their posts it repeats, so being reposted by influential
accounts counts more (PageRank of Page et al., 1999, on a weighted graph).
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.session import materialize

REPOSTED_HANDLE = r"^RT @([A-Za-z0-9_]+)"
DAMPING = 0.85
#: Largest relative error of an account's influence.
TOLERANCE = 2e-5


def handle(account: Column) -> Column:
    """The account with A-Z in lower case; other letters stay as they are."""
    return F.translate(account, string.ascii_uppercase, string.ascii_lowercase)


def repost_links(posts: DataFrame) -> DataFrame:
    """``(source, target, weight)``: how many distinct posts ``source`` reposted from ``target``.

    Posts without an author, and reposts of an account's own posts, give no link.
    """
    reposts = posts.select(
        "id", handle(F.col("author")).alias("source"), handle(F.regexp_extract("text", REPOSTED_HANDLE, 1)).alias("target")
    ).where("source IS NOT NULL AND target != '' AND source != target")
    return reposts.distinct().groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))


def _passed_on(shares: DataFrame, sent: DataFrame) -> DataFrame:
    """One step: what accounts received in the last step goes on to those they repost."""
    arriving = shares.join(sent.select(F.col("account").alias("source"), "received"), "source").groupBy(
        F.col("target").alias("account")
    ).agg(F.sum(F.col("share") * F.col("received")).alias("received"))
    return arriving.join(sent.select("account", F.col("received").alias("before")), "account")


def _settled(step: DataFrame, damping: float, tolerance: float) -> bool:
    """Whether all that is still to be passed on changes no influence by more than ``tolerance``.

    Every account has an influence of at least 1 before scaling. If each received
    at most ``ratio`` times as much as in the step before, this holds for all later
    steps too, so they add up to a geometric series. Where no such ratio exists
    yet, the total of all accounts bounds the rest.
    """
    newest, ratio, total = (value or 0.0 for value in step.agg(
        F.max("received"), F.max(F.col("received") / F.col("before")), F.sum("received")
    ).first())
    return (ratio < 1 and newest * ratio <= tolerance * (1 - ratio)) or total * damping <= tolerance * (1 - damping)


def influence(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Each account's share of the influence, with the reposts it got and how many accounts made them.

    Influence solves ``r(b) = (1 - d) / N + d * (sum of r(a) w(a, b) / W(a) + D / N)``
    with ``D`` the influence of accounts that repost nobody. That part is equal for
    all accounts, so it is left out while influence is passed along the links and
    made up for by scaling the result to a sum of 1. A step only holds accounts that
    something still reaches, which soon are few. No account's links are gathered in one place.
    """
    links = materialize(links)
    given = links.groupBy("source").agg(F.sum("weight").alias("given"))
    shares = materialize(links.join(given, "source").select(
        "source", "target", (F.lit(damping) * F.col("weight") / F.col("given")).alias("share")
    ))
    accounts = links.select(F.col("source").alias("account")).union(links.select("target")).distinct()
    step = materialize(accounts.withColumn("received", F.lit(1.0)))
    parts = step
    while True:
        step = materialize(_passed_on(shares, step))
        parts = parts.union(step.select("account", "received"))
        if _settled(step, damping, tolerance):
            break
    state = materialize(parts.groupBy("account").agg(F.sum("received").alias("influence")))
    received = links.groupBy(F.col("target").alias("account")).agg(
        F.sum("weight").alias("reposts"), F.count(F.lit(1)).alias("reposters")
    )
    total = state.agg(F.sum("influence").alias("total"))
    return state.join(received, "account", "left").join(F.broadcast(total)).select(
        "account", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("reposts", "reposters")],
        (F.col("influence") / F.col("total")).alias("influence"),
    )
