"""All three feeds of a drop folder, each file routed by its name prefix."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from ledgerline.daily import Feeds
from ledgerline.sources.delimited import read_delimited
from ledgerline.sources.routing import list_folder, route_files
from ledgerline.sources.workbooks import read_blacklist_feed, read_terminal_workbooks


def routed_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """The feed of every file in ``folder`` that has one, by file name. The listing is metadata, not data."""
    return {r["file_name"]: r["feed"] for r in route_files(list_folder(spark, folder)).collect()}


def read_drop_folder(spark: SparkSession, folder: str, files: Mapping[str, str] | None = None) -> Feeds:
    """The feeds found in ``folder``, from all of its files or from ``files`` (the feed of each file name).

    A feed with no file stays None, so the daily run skips it instead of
    treating it as empty.
    """
    files = routed_files(spark, folder) if files is None else files

    def read(feed: str, reader):
        paths = [f"{folder.rstrip('/')}/{name}" for name in sorted(files) if files[name] == feed]
        return reader(spark, paths) if paths else None

    return Feeds(transactions=read("transactions", read_delimited), terminals=read("terminals", read_terminal_workbooks),
                 passports=read("passports", read_blacklist_feed))
