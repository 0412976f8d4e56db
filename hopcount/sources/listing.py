"""The zone listing: every object of the zone buckets with its path fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopcount.functions import paths as P

ZONES = ("RAW", "CERT", "ANALYTIC")


def objects(zone_objects: DataFrame) -> DataFrame:
    """Listing with ``file_name`` and ``folder`` derived from the path."""
    return (zone_objects
            .select("object_id", "bucket", "zone", "path", "updated_at")
            .withColumn("file_name", P.file_name("path"))
            .withColumn("folder", P.folder("path")))


def object_path_fields(zone_objects: DataFrame) -> DataFrame:
    """Every listed object with file name, folder, folder date text and file-name date."""
    o = objects(zone_objects)
    return o.select(
        "object_id", "zone", "path", "file_name", "folder",
        P.folder_date("folder").alias("folder_date"),
        P.name_date("file_name").alias("name_date"))


def file_inventory(zone_objects: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Every ``.csv`` object in the zones, at any depth, with its emptiness.

    An object is empty (zero bytes) when it has no lines; emptiness comes from a
    left anti join against the distinct object ids that have lines.
    """
    csv = objects(zone_objects).where(P.is_csv("path"))
    with_lines = object_lines.select("object_id").distinct().withColumn("_has", F.lit(True))
    return (csv.join(with_lines, "object_id", "left")
            .select("zone", "path", "file_name", "folder", "updated_at",
                    F.col("_has").isNull().alias("is_empty")))
