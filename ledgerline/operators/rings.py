"""Rings of clients connected by shared phones, passports or accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import is_blank
from ledgerline.session import stored


def _links(shared: DataFrame) -> DataFrame:
    """Each client linked to the smallest client with the same value, so that n clients need n links and not n * n."""
    # The first clients are stored, so that the join can split the rows of a value that very many clients share.
    first = stored(shared.groupBy("kind", "value").agg(F.min("client_id").alias("root"), F.count("*").alias("clients"))
                   .where("clients > 1").drop("clients"), "first-clients")
    return shared.join(first, ["kind", "value"]).where("client_id <> root").select("client_id", "root").distinct()


def _with_smallest(links: DataFrame) -> DataFrame:
    """``links`` with ``least``, the smallest ``root`` of each client. It is stored first, so that the join can split a hub's rows."""
    return links.join(stored(links.groupBy("client_id").agg(F.min("root").alias("least")), "smallest-neighbours"), "client_id")


def components(links: DataFrame) -> DataFrame:
    """(client_id, root) of every linked client, where ``root`` is the smallest one reachable through ``links``.

    ``links`` has a client and a smaller one, ``root``. A round moves every client's larger neighbours to its smallest
    one and then its smaller neighbours too. Links never grow in number, and the rounds grow with the logarithm of a
    ring's size. A round reads and writes stored tables only.
    """
    links, changed = stored(links, "links"), True
    while changed:
        both = links.unionByName(links.select(F.col("root").alias("client_id"), F.col("client_id").alias("root")))
        moved = _with_smallest(both).where("root > client_id").select(F.col("root").alias("client_id"), F.least("least", "client_id").alias("root"))
        moved = _with_smallest(stored(moved.distinct(), "links"))
        others = moved.where("root <> least").select(F.col("root").alias("client_id"), F.col("least").alias("root"))
        following = stored(others.unionByName(moved.select("client_id", F.col("least").alias("root"))).distinct(), "links")
        changed = not (following.exceptAll(links).isEmpty() and links.exceptAll(following).isEmpty())
        links = following
    return links.unionByName(links.select(F.col("root").alias("client_id"), "root").distinct())


def holder_rings(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every client that shares a value with another, with its ring's smallest client and size.

    Two clients are linked when any version of both has the same phone or passport, or when versions of one
    account name both. Values compare exactly; NULL and blank ones link nobody, and neither do owners that
    ``clients`` does not list.
    """
    known = clients.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    owners = accounts.select(F.col("client").alias("client_id"), F.col("account_num")).join(known, "client_id", "left_semi")
    values = [rows.select("client_id", F.lit(name).alias("kind"), F.col(name).alias("value"))
              for rows, name in ((clients, "phone"), (clients, "passport_num"), (owners, "account_num"))]
    shared = reduce(DataFrame.unionByName, values).where(F.col("client_id").isNotNull() & ~is_blank("value")).distinct()
    found = stored(components(_links(shared)), "rings")
    sizes = stored(found.groupBy("root").agg(F.count("*").alias("ring_size")), "ring-sizes")
    return found.join(sizes, "root").select("client_id", F.col("root").alias("ring_id"), "ring_size")
