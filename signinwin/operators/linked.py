"""Accounts linked by the addresses their sign-ins failed from.

Accounts of one address are not paired with each other: each is linked to the address's
smallest username, so links grow with the accounts and not with their square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.sinks import write_parquet
from .clock import small_broadcast


def _hang(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang neighbours on the smallest of them: larger ones if ``both_ways``, else smaller ones."""
    sides = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low"))) if both_ways else links
    least = sides.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
    met = sides.join(least, "node")
    if both_ways:
        return met.where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
    moved = met.where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(least.select("node", F.col("least").alias("low"))).where("node <> low").distinct()


def groups(links: DataFrame, path: str) -> DataFrame:
    """(node, low) for each node of ``links`` (node, low) but a group's smallest, which is ``low``.

    Links are turned towards smaller nodes, by turns those of larger and of smaller neighbours, until nothing
    changes: after about log(n) passes, each written below ``path``.
    """
    turned = links.where("node <> low").select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low"))
    turned, before, n = write_parquet(turned.distinct(), f"{path}/0"), None, 0
    while True:
        state = turned.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return turned
        before, n = state, n + 1
        turned = write_parquet(_hang(_hang(turned, True), False), f"{path}/{n}")


def linked_accounts(table: DataFrame) -> DataFrame:
    """Per username of ``table`` (username, ipAddress): its group, the group's size, and how many addresses it shares.

    Names and addresses are compared exactly; a null address links nothing. An account alone is a group
    of one.
    """
    path = run_dir(table.sparkSession, "linked_accounts")
    seen = write_parquet(table.select("username", "ipAddress").distinct(), f"{path}/seen")
    known = seen.where("ipAddress IS NOT NULL")
    addresses = known.groupBy("ipAddress").agg(F.min("username").alias("low"), F.count("*").alias("users"))
    met = write_parquet(known.join(addresses, "ipAddress"), f"{path}/met")
    found = groups(met.select(F.col("username").alias("node"), "low"), f"{path}/groups")
    counts = met.groupBy("username").agg(F.count("*").alias("addresses"), F.count_if(F.col("users") > 1).alias("shared_addresses"))
    zero = F.lit(0).cast("long")
    accounts = write_parquet(
        seen.select("username").distinct().join(found.withColumnRenamed("node", "username"), "username", "left")
        .join(counts, "username", "left")
        .select("username", F.coalesce("low", "username").alias("group_username"),
                F.coalesce("addresses", zero).alias("addresses"), F.coalesce("shared_addresses", zero).alias("shared_addresses")),
        f"{path}/accounts")
    # Only groups of several need their size looked up.
    sizes = accounts.groupBy("group_username").agg(F.count("*").alias("group_users")).where("group_users > 1")
    return (accounts.join(small_broadcast(sizes, sizes.count()), "group_username", "left")
            .select("username", "group_username", F.coalesce("group_users", F.lit(1).cast("long")).alias("group_users"),
                    "addresses", "shared_addresses"))
