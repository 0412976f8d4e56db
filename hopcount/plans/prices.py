"""Price history of vehicles from the delivered price files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopcount.functions import numbers as N
from hopcount.functions import paths as P
from hopcount.operators import measures as M
from hopcount.plans.reconcile import ZoneCopies
from hopcount.sources import csv_lines as C
from hopcount.sources.tables import FeedTables, config_broadcast

PRICE_COLUMNS = ("veh_id", "effective_date", "retail_price")


def vehicle_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of constant retail price per table and vehicle, without gaps or overlaps.

    Takes ANALYTIC files of tables with the three price columns. Records with
    a malformed id, date or price do not count. Of several prices for one day,
    that of the file updated last counts. A period ends where the next one
    starts; the last one is open.
    """
    t = FeedTables(spark, folder)
    places = (M.target_columns(t.target_schema).groupBy("target_table")
              .agg(*[F.max(F.when(F.col("column_name") == c, F.col("ordinal"))).alias(f"_{c}") for c in PRICE_COLUMNS])
              .dropna())
    copies = ZoneCopies(t, lambda routed: routed.where(F.col("zone") == "ANALYTIC")
                        .join(config_broadcast(places.select("target_table")), "target_table", "left_semi"))
    cells = (copies.records(("ANALYTIC",)).join(config_broadcast(places), "target_table").withColumn("_cells", C.cells("text"))
             .select("target_table", "updated_at", "path", "record_no",
                     *[F.try_element_at("_cells", F.col(f"_{c}")).alias(c) for c in PRICE_COLUMNS]))
    prices = cells.select(
        "target_table", "updated_at", "path", "record_no", P.iso_date("effective_date").alias("valid_from"),
        F.when(N.is_integer_text("veh_id"), F.col("veh_id").try_cast("long")).alias("veh_id"),
        F.when(N.is_plain_number("retail_price"), F.col("retail_price").try_cast("double")).alias("retail_price")).dropna(
            subset=["valid_from", "veh_id", "retail_price"])
    daily = (prices.groupBy("target_table", "veh_id", "valid_from")
             .agg(F.max_by("retail_price", F.struct("updated_at", "path", "record_no")).alias("retail_price")))
    by_date = Window.partitionBy("target_table", "veh_id").orderBy("valid_from")
    changes = (daily.withColumn("_before", F.lag("retail_price").over(by_date))
               .where(F.col("_before").isNull() | (F.col("_before") != F.col("retail_price"))))
    return changes.select("target_table", "veh_id", "valid_from", F.lead("valid_from").over(by_date).alias("valid_to"), "retail_price")


def price_total_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles with a price, and the total of their prices, on every day from
    a table's first price to its last change.

    Each period adds its price on its first day and takes it off on the day
    after its last. These changes are summed per day and then run up, so no
    row is made per vehicle and day. Totals are summed as decimals, so prices
    that come and go leave no rounding behind.
    """
    periods = vehicle_price_history(spark, folder)
    price = F.col("retail_price").cast("decimal(38,10)")
    changes = periods.select("target_table", "valid_from", F.inline(F.array(
        F.struct(F.col("valid_from").alias("day"), F.lit(1).alias("_vehicles"), price.alias("_price")),
        F.struct(F.col("valid_to").alias("day"), F.lit(-1).alias("_vehicles"), (-price).cast("decimal(38,10)").alias("_price")))))
    by_day = (changes.where(F.col("day").isNotNull()).groupBy("target_table", "day")
              .agg(F.sum("_vehicles").alias("_vehicles"), F.sum("_price").alias("_price")))
    so_far = Window.partitionBy("target_table").orderBy("day")
    held = by_day.select("target_table", "day", F.sum("_vehicles").over(so_far).alias("vehicles"), F.sum("_price").over(so_far).alias("_total"),
                         F.date_sub(F.coalesce(F.lead("day").over(so_far), F.date_add("day", 1)), 1).alias("_until"))
    return held.select("target_table", F.explode(F.sequence("day", "_until")).alias("day"), "vehicles", F.col("_total").cast("double").alias("total_price"))
