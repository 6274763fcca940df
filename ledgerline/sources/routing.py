"""Routing of a drop folder's files to the three feeds by name prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Feed of a file by the first eight characters of its name (case-sensitive).
FEED_PREFIXES = {
    "transact": "transactions",
    "terminal": "terminals",
    "passport": "passports",
}


def route_files(listing: DataFrame, name_col: str = "file_name") -> DataFrame:
    """(file_name, feed) for every listed file whose name has a known prefix.

    Every file is routed, not only the last of each feed; a file matching no
    prefix gets no row.
    """
    prefix = F.substring(F.col(name_col), 1, 8)
    feed = None
    for p, name in FEED_PREFIXES.items():
        feed = (F.when(prefix == p, name) if feed is None else feed.when(prefix == p, name))
    return (listing.select(F.col(name_col).alias("file_name")).distinct()
            .select("file_name", feed.alias("feed"))
            .where(F.col("feed").isNotNull()))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """File names in ``folder`` (not its subfolders); file contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder)
    return files.select(F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"))
