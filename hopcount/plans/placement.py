"""Where delivered files belong that the routes don't place, or place wrongly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.functions import paths as P
from hopcount.operators import measures as M
from hopcount.operators import routing
from hopcount.operators.near_names import near_names
from hopcount.plans.reload import fits
from hopcount.session import cut_lineage
from hopcount.sources import csv_lines as C
from hopcount.sources.listing import objects
from hopcount.sources.tables import FeedTables, config_broadcast

DATE_PART = r"(?s)^(.*?)[0-9]{4}-[0-9]{2}-[0-9]{2}_"
# Types whose cells must have a form; any text fits the others.
FORMS = ("INTEGER", "FLOAT", "DATE")


def delivered_files(tables: FeedTables) -> DataFrame:
    """Objects that look like data files, the case of their ending aside."""
    name = F.lower("file_name")
    return objects(tables.zone_objects).where(P.is_data_file_name(name) & ~P.is_reject_path("path"))


def model_names(tables: FeedTables) -> DataFrame:
    """File names that each route accepts: (``dataset``, ``route_key``, ``target_table``, ``dated``, ``model``).
    Names of ``dated`` routes hold a date that the model leaves out."""
    routes = tables.feed_routes.select("dataset", "prefix", "route_key", "target_table", "key_rule").distinct()
    route = ["dataset", "route_key", "target_table"]
    built = routes.where("key_rule != 'name'").select(
        *route, (F.col("key_rule") == "last_token").alias("dated"), F.concat(F.coalesce("prefix", F.lit("")), "route_key", F.lit(".csv")).alias("model"))
    named = (routes.where("key_rule = 'name'").join(tables.file_routes.select("dataset", "route_key", "file_name"), ["dataset", "route_key"])
             .select(*route, F.lit(False).alias("dated"), F.col("file_name").alias("model")))
    return built.unionByName(named).distinct()


def route_suggestions(spark: SparkSession, folder: str, max_distance: int = 4) -> DataFrame:
    """The nearest routes for files that no route accepts, by the characters in
    which their names differ from names that it would."""
    t = FeedTables(spark, folder)
    routed = routing.routed_copies(t.zone_objects, t.feed_routes, t.file_routes).select("path").distinct()
    files = cut_lineage(delivered_files(t).select("path", "file_name").distinct().join(routed, "path", "left_anti"))
    models = cut_lineage(model_names(t))
    compared = files.select("path", F.explode(F.array(
        F.struct(F.lit(False).alias("dated"), F.col("file_name").alias("name")),
        F.struct(F.lit(True).alias("dated"), F.regexp_replace("file_name", DATE_PART, "$1").alias("name")))).alias("_c")).select("path", "_c.*")
    near = near_names(compared.select("name").distinct(), models.select("model").distinct(), max_distance)
    route = ["dataset", "route_key", "target_table"]
    found = (compared.join(near, "name").join(models, ["model", "dated"])
             .groupBy("path", *route).agg(F.min("distance").alias("distance")))
    least = found.groupBy("path").agg(F.min("distance").alias("distance"))
    return found.join(least, ["path", "distance"]).select("path", *route, "distance")


def layout_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Which tables' layouts the records of each RAW file fit, and where its routes lead.

    A record is reduced to a profile: which forms each of its cells has. A file
    has few different ones, so they are counted first, and only they are
    compared with the layouts.
    """
    t = FeedTables(spark, folder)
    files = delivered_files(t).where(F.col("zone") == "RAW").select("object_id", "path")
    lines = M.lines_of(files, t.object_lines)
    forms = lambda cell: sum((F.when(fits(cell, F.lit(form)), 1 << i).otherwise(0) for i, form in enumerate(FORMS)), F.lit(0))
    profiles = cut_lineage(C.record_texts(lines, C.scan_lines(lines, keep=cut_lineage)).join(files, "object_id")
                           .groupBy("path", F.transform(C.cells("text"), forms).alias("profile")).agg(F.count(F.lit(1)).alias("records")))

    needed = F.coalesce(*[F.when(F.col("data_type") == form, 1 << i) for i, form in enumerate(FORMS)], F.lit(0))
    layouts = (M.target_columns(t.target_schema).groupBy("target_table")
               .agg(F.transform(F.array_sort(F.collect_list(F.struct("ordinal", needed.alias("form")))), lambda c: c["form"]).alias("layout")))
    fitting = F.forall(F.arrays_zip("profile", "layout"), lambda c: c["profile"].bitwiseAND(c["layout"]) == c["layout"])
    per_table = (profiles.join(config_broadcast(layouts), F.size("profile") == F.size("layout")).where(fitting)
                 .groupBy("path", "target_table").agg(F.sum("records").alias("_n")))
    best = per_table.groupBy("path").agg(F.max("_n").alias("fitting_records"), F.collect_list(F.struct("target_table", "_n")).alias("_tables"))
    tables = F.array_sort(F.transform(F.filter("_tables", lambda x: x["_n"] == F.col("fitting_records")), lambda x: x["target_table"]))
    raw = t.zone_objects.where(F.col("zone") == "RAW")
    routes = routing.routed_copies(raw, t.feed_routes, t.file_routes).groupBy("path").agg(F.array_sort(F.collect_set("target_table")).alias("routed_tables"))
    none = F.array().cast("array<string>")
    return (profiles.groupBy("path").agg(F.sum("records").alias("records"))
            .join(best.withColumn("fitting_tables", tables), "path", "left").join(routes, "path", "left")
            .select("path", "records", F.coalesce("fitting_records", F.lit(0)).alias("fitting_records"),
                    F.coalesce("fitting_tables", none).alias("fitting_tables"), F.coalesce("routed_tables", none).alias("routed_tables")))
