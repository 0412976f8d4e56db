"""Jobs over the zone listing, routing config and per-file measures.

Each function reads the tables below ``folder`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopcount.operators import failures as FL
from hopcount.operators import measures as M
from hopcount.operators import routing
from hopcount.sources import listing
from hopcount.sources.tables import FeedTables


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return listing.file_inventory(t.zone_objects, t.object_lines)


def object_path_fields(spark: SparkSession, folder: str) -> DataFrame:
    return listing.object_path_fields(FeedTables(spark, folder).zone_objects)


def target_columns(spark: SparkSession, folder: str) -> DataFrame:
    return M.target_columns(FeedTables(spark, folder).target_schema)


def table_count(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return M.table_count(t.warehouse_rows, t.feed_routes)


def record_count(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return M.record_count(t.zone_objects, t.object_lines)


def line_count(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return M.line_count(t.zone_objects, t.object_lines)


def multiline_record_files(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return M.multiline_record_files(t.zone_objects, t.object_lines)


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return M.control_totals(t.zone_objects, t.object_lines)


def sidecar_problems(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return M.sidecar_problems(t.zone_objects, t.object_lines)


def select_data_files(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return routing.select_data_files(t.zone_objects, t.feed_routes) \
        .select("dataset", "zone", "path", "file_name")


def select_cadence(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return routing.select_cadence(t.zone_objects, t.feed_routes) \
        .select("dataset", "zone", "path", "file_name", "cadence")


ROUTE_COLUMNS = ["dataset", "zone", "path", "file_name", "route_key", "target_table"]


def route_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return routing.route_by_prefix(t.zone_objects, t.feed_routes).select(*ROUTE_COLUMNS)


def route_by_last_token(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return routing.route_by_last_token(t.zone_objects, t.feed_routes).select(*ROUTE_COLUMNS)


def route_by_name(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return routing.route_by_name(t.zone_objects, t.feed_routes, t.file_routes).select(*ROUTE_COLUMNS)


def unmatched_files(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return routing.unmatched_files(t.zone_objects, t.feed_routes, t.file_routes, t.target_schema)


def raw_cells(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return FL.raw_cells(t.zone_objects, t.object_lines)


def failure_marker_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return FL.failure_marker_counts(t.zone_objects, t.object_lines)


def failure_rate_per_file(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedTables(spark, folder)
    return FL.failure_rate_per_file(t.zone_objects, t.object_lines)


def failure_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Records per zone and set of failure messages that they carry together."""
    t = FeedTables(spark, folder)
    return FL.failure_patterns(t.zone_objects, t.object_lines)
