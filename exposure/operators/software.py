"""Installed software compared across the fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_order(version: Column) -> Column:
    """A text that sorts like a dotted version number, NULL for anything else.

    Groups of digits compare as whole numbers of any length: each is written behind its
    length, without leading zeros. Groups of 0 at the end change nothing.
    """
    trimmed = F.regexp_replace(version, r"(\.0+)+$", "")
    groups = F.transform(F.split(trimmed, r"\."), lambda g: F.regexp_replace(g, "^0+", ""))
    key = F.array_join(F.transform(groups, lambda g: F.concat(F.lpad(F.length(g).cast("string"), 10, "0"), g)), ".")
    return F.when(version.rlike(r"^[0-9]+(\.[0-9]+)*\z"), key)


def outdated_software(installed: DataFrame) -> DataFrame:
    """Per endpoint and product, the installed version if the fleet has a newer one.

    The greatest version on an endpoint counts. ``newest_on`` is the number of endpoints
    with the newest one. Rows without an endpoint or with a version that is not a dotted
    number are left out.
    """
    text = F.translate(F.col("version.versionName"), ",", ".")
    rows = installed.select(F.col("endpoint.endpointId").alias("endpoint_id"),
                            F.col("publisherProductHash").alias("product_hash"), text.alias("version"),
                            version_order(text).alias("place")).where("endpoint_id is not null and place is not null")
    spelled = rows.groupBy("product_hash", "endpoint_id", "place").agg(F.min("version").alias("version"))
    best = spelled.groupBy("product_hash", "endpoint_id").agg(F.max(F.struct("place", "version")).alias("best")).select(
        "product_hash", "endpoint_id", "best.*")
    levels = best.groupBy("product_hash", "place").agg(F.min("version").alias("newest_version"), F.count("*").alias("newest_on"))
    newest = levels.groupBy("product_hash").agg(F.max(F.struct("place", "newest_version", "newest_on")).alias("newest"))
    return best.join(newest, "product_hash").where("place < newest.place").select(
        "endpoint_id", "product_hash", F.col("version").alias("installed_version"), "newest.newest_version", "newest.newest_on")
