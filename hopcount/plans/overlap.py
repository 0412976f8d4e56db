"""Files delivered under different names that hold mostly the same records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.operators import measures as M
from hopcount.operators.minhash import candidate_pairs, overlaps
from hopcount.session import cut_lineage
from hopcount.sources import csv_lines as C
from hopcount.sources.tables import FeedTables


def file_overlap(spark: SparkSession, folder: str, min_similarity: float = 0.5) -> DataFrame:
    """RAW data files whose names differ and whose distinct records overlap.

    ``similarity`` is the share of records in both files among those in either.
    Candidates come from record sketches, which may miss a few pairs close to
    one half and more below it; what is returned has been counted exactly.
    """
    t = FeedTables(spark, folder)
    files = M.raw_data_files(t.zone_objects).select("object_id", F.col("path").alias("set"), "file_name")
    lines = M.lines_of(files, t.object_lines)
    members = cut_lineage(C.record_texts(lines, C.scan_lines(lines, keep=cut_lineage)).join(files, "object_id")
                          .select("set", "file_name", F.col("text").alias("member")).distinct())
    found = overlaps(members, cut_lineage(candidate_pairs(members, "file_name")))
    return (found.select(F.col("a").alias("path_a"), F.col("b").alias("path_b"), "shared", (F.col("shared") / F.col("either")).alias("similarity"))
            .where(F.col("similarity") >= min_similarity))
