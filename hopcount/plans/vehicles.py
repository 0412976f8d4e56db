"""What the delivered files say about vehicles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.functions import json as J
from hopcount.functions import numbers as N
from hopcount.operators import measures as M
from hopcount.plans.reconcile import ZoneCopies, in_zones
from hopcount.session import cut_lineage
from hopcount.sources import csv_lines as C
from hopcount.sources.listing import ZONES
from hopcount.sources.tables import FeedTables, config_broadcast
from hopcount.streaming.sinks import job_dir, point_table_at

VEHICLE = "veh_id"


def vehicle_ids(copies: ZoneCopies, zones: tuple[str, ...]) -> DataFrame:
    """The 64-bit integers in the vehicle column of every record, with the columns of their file."""
    place = M.target_columns(copies.tables.target_schema).where(F.col("column_name") == VEHICLE).select("target_table", "ordinal")
    cells = copies.texts(zones).join(config_broadcast(place), "target_table").withColumn("value", F.try_element_at(C.cells("text"), F.col("ordinal")))
    ids = F.when(N.is_integer_text("value"), F.col("value").try_cast("long"))
    return cells.select(*copies.routed.columns, ids.alias(VEHICLE)).where(F.col(VEHICLE).isNotNull())


TEXTS = ("make", "model", "derivative")
NUMBERS = ("retail_price", "value_average")
OPTION = ("option_code", "option_price")


def vehicle_catalogue(spark: SparkSession, folder: str, table: str = "vehicle_catalogue") -> DataFrame:
    """The latest description, prices and options of every vehicle in ANALYTIC,
    kept in the catalog table ``table``, which each run replaces.

    Each value comes from the vehicle's latest record in a table with such a
    column, and is null if it is missing there. The options are those in the
    latest file with options for the vehicle.
    """
    tables = FeedTables(spark, folder)
    names = (VEHICLE, *TEXTS, *NUMBERS, *OPTION)
    places = (M.target_columns(tables.target_schema).groupBy("target_table")
              .agg(*[F.max(F.when(F.col("column_name") == c, F.col("ordinal"))).alias(f"_{c}") for c in names]).where(F.col(f"_{VEHICLE}").isNotNull()))
    copies = ZoneCopies(tables, lambda routed: in_zones("ANALYTIC")(routed).join(config_broadcast(places.select("target_table")), "target_table", "left_semi"))

    def cell(name: str) -> Column:
        value = F.try_element_at("_cells", F.col(f"_{name}"))
        return F.when(~N.is_missing(value), value)

    def number(name: str) -> Column:
        return F.when(N.is_plain_number(cell(name)), cell(name).try_cast("double"))

    when = F.struct("updated_at", "path", "record_no")
    has = lambda name: F.col(f"_{name}").isNotNull()
    records = (copies.records(("ANALYTIC",)).join(config_broadcast(places), "target_table").withColumn("_cells", C.cells("text"))
               .withColumn(VEHICLE, F.when(N.is_integer_text(cell(VEHICLE)), cell(VEHICLE).try_cast("long"))).where(F.col(VEHICLE).isNotNull()))
    # Latest values are ordered by when they came; those of other tables stay out.
    values = {**{c: cell(c) for c in TEXTS}, **{c: number(c) for c in NUMBERS}}
    found = records.select(VEHICLE, when.alias("_when"), *[F.when(has(c), F.struct(when.alias("when"), v.alias("value"))).alias(c) for c, v in values.items()],
                           F.when(has(OPTION[0]) & has(OPTION[1]), F.struct(cell(OPTION[0]).alias("code"), number(OPTION[1]).alias("price"))).alias("_option"))
    found = cut_lineage(found)
    latest = found.groupBy(VEHICLE).agg(*[F.max(c)["value"].alias(c) for c in values])
    file = F.struct("_when.updated_at", "_when.path")
    by_code = (found.where(F.col("_option").isNotNull()).groupBy(VEHICLE, file.alias("_file"), F.col("_option.code").alias("option_code"))
               .agg(F.max_by("_option.price", "_when").alias("option_price")))
    by_file = by_code.groupBy(VEHICLE, "_file").agg(F.array_sort(F.collect_list(F.when(F.col("option_code").isNotNull(), F.struct(*OPTION)))).alias("_options"))
    options = by_file.groupBy(VEHICLE).agg(F.max_by("_options", "_file").alias("options"))
    none = F.array().cast(by_file.schema["_options"].dataType)
    catalogue = latest.join(options, VEHICLE, "left").select(VEHICLE, *TEXTS, *NUMBERS, F.coalesce("options", none).alias("options"))

    path = f"{job_dir(spark, table)}/catalogue"
    catalogue.write.parquet(path)
    point_table_at(spark, table, path)
    return spark.table(table)


def requested_lost_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles that clients asked the API for and senders delivered, but that
    no warehouse table has: how often and when last, and the last zone that holds them."""
    tables = FeedTables(spark, folder)
    asked = J.integer_field("payload", "params.veh_id").try_cast("long")
    requests = (tables.audit_logs.dropDuplicates(["id"]).select(asked.alias(VEHICLE), "timestamp").where(F.col(VEHICLE).isNotNull())
                .groupBy(VEHICLE).agg(F.count(F.lit(1)).alias("calls"), F.max("timestamp").alias("last_call")))
    loaded = tables.warehouse_rows.select(VEHICLE).where(F.col(VEHICLE).isNotNull()).distinct()
    lost = cut_lineage(requests.join(loaded, VEHICLE, "left_anti"))
    held = (vehicle_ids(ZoneCopies(tables), ZONES).join(lost.select(VEHICLE), VEHICLE, "left_semi").groupBy(VEHICLE)
            .agg(*[F.bool_or(F.col("zone") == z).alias(z) for z in ZONES]).where("RAW"))
    last_zone = F.coalesce(*[F.when(F.col(z), z) for z in reversed(ZONES)])
    return lost.join(held.select(VEHICLE, last_zone.alias("last_zone")), VEHICLE)
