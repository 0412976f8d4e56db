"""Selecting data files and routing them to warehouse tables.

A dataset's data files are the ``.csv`` objects whose file name starts with
the dataset prefix and is not a schema or metadata sidecar. Each dataset
routes its files by one key rule:

* ``strip`` – key is the file name with every occurrence of the prefix and of
  ``.csv`` removed;
* ``last_token`` – key is the last ``_``-separated token of that remainder;
* ``name`` – key comes from an exact file-name lookup in ``file_routes``.

The key then selects ``target_table`` from ``feed_routes``. Every lookup is
an equi-join against a broadcast, size-checked config table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopcount.functions import paths as P
from hopcount.sources.listing import objects
from hopcount.sources.tables import config_broadcast, config_select, is_config

COPY_COLUMNS = ["dataset", "zone", "path", "file_name", "route_key", "target_table",
                "object_id", "bucket", "folder", "updated_at"]


def datasets(feed_routes: DataFrame) -> DataFrame:
    """One row per dataset: prefix, cadence and key rule."""
    return config_select(feed_routes, ["dataset", "prefix", "cadence", "key_rule"])


def route_table(feed_routes: DataFrame) -> DataFrame:
    """``(dataset, route_key) -> target_table``; repeated config rows collapse."""
    return config_select(feed_routes, ["dataset", "route_key", "target_table"])


def select_data_files(zone_objects: DataFrame, feed_routes: DataFrame) -> DataFrame:
    """Candidate data files per dataset, in any zone.

    The prefix test is an equi-join: each file name offers its leading
    substrings at the prefix lengths present in the config (the empty string
    standing for a dataset without prefix), and these are joined to the
    dataset prefixes.
    """
    ds = datasets(feed_routes)
    if is_config(ds):
        lengths = sorted({len(r["prefix"] or "") for r in ds._config_rows})
    else:  # at most as many as a file name has characters
        lengths = sorted(r[0] for r in ds.select(F.length(F.coalesce("prefix", F.lit("")))).distinct().collect())
    files = objects(zone_objects).where(P.is_data_file_name("file_name"))
    leading = F.array_distinct(F.array(*[F.substring("file_name", 1, n) for n in lengths])) \
        if lengths else F.array().cast("array<string>")
    candidates = files.withColumn("_pk", F.explode(leading))
    keyed = config_broadcast(ds).withColumn("_pk", F.coalesce("prefix", F.lit("")))
    return candidates.join(keyed, "_pk").drop("_pk")


def select_cadence(zone_objects: DataFrame, feed_routes: DataFrame) -> DataFrame:
    """Data files inside their dataset's cadence folder (a path segment equal to it)."""
    sel = select_data_files(zone_objects, feed_routes)
    return sel.where(F.array_contains(F.split("path", "/"), F.col("cadence")))


def _strip_key(name: str = "file_name") -> F.Column:
    return F.replace(F.replace(F.col(name), F.coalesce(F.col("prefix"), F.lit(""))), F.lit(".csv"))


def _join_routes(keyed: DataFrame, feed_routes: DataFrame) -> DataFrame:
    return keyed.join(config_broadcast(route_table(feed_routes)), ["dataset", "route_key"])


def route_by_prefix(zone_objects: DataFrame, feed_routes: DataFrame,
                    selected: DataFrame | None = None) -> DataFrame:
    sel = selected if selected is not None else select_data_files(zone_objects, feed_routes)
    keyed = sel.where(F.col("key_rule") == "strip").withColumn("route_key", _strip_key())
    return _join_routes(keyed, feed_routes).select(*COPY_COLUMNS)


def route_by_last_token(zone_objects: DataFrame, feed_routes: DataFrame,
                        selected: DataFrame | None = None) -> DataFrame:
    sel = selected if selected is not None else select_data_files(zone_objects, feed_routes)
    keyed = (sel.where(F.col("key_rule") == "last_token")
             .withColumn("route_key", F.substring_index(_strip_key(), "_", -1)))
    return _join_routes(keyed, feed_routes).select(*COPY_COLUMNS)


def route_by_name(zone_objects: DataFrame, feed_routes: DataFrame,
                  file_routes: DataFrame) -> DataFrame:
    """Exact lookups: file name -> key (``file_routes``), key -> table (``feed_routes``)."""
    if is_config(feed_routes) and is_config(file_routes):
        by_name = {r["dataset"] for r in feed_routes._config_rows if r["key_rule"] == "name"}
        names = config_select(file_routes, ["dataset", "file_name", "route_key"],
                              where=lambda r: r["dataset"] in by_name)
    else:
        name_ds = datasets(feed_routes).where(F.col("key_rule") == "name").select("dataset")
        names = (file_routes.select("dataset", "file_name", "route_key").distinct()
                 .join(name_ds, "dataset", "left_semi"))
    files = objects(zone_objects).where(P.is_data_file_name("file_name"))
    keyed = files.join(config_broadcast(names), "file_name")
    return _join_routes(keyed, feed_routes).select(*COPY_COLUMNS)


def routed_copies(zone_objects: DataFrame, feed_routes: DataFrame,
                  file_routes: DataFrame) -> DataFrame:
    """Every routed data file copy in any zone, by its dataset's key rule."""
    sel = select_data_files(zone_objects, feed_routes)
    parts = [route_by_prefix(zone_objects, feed_routes, sel),
             route_by_last_token(zone_objects, feed_routes, sel),
             route_by_name(zone_objects, feed_routes, file_routes)]
    return reduce(DataFrame.unionByName, parts)


def unmatched_files(zone_objects: DataFrame, feed_routes: DataFrame, file_routes: DataFrame,
                    target_schema: DataFrame) -> DataFrame:
    """Findings: unrouted candidates, routed RAW files missing from a later zone,
    and routed copies whose table has no layout."""
    sel = select_data_files(zone_objects, feed_routes)
    candidates = sel.where((F.col("key_rule") != "name") |
                           F.array_contains(F.split("path", "/"), F.col("dataset")))
    routed = routed_copies(zone_objects, feed_routes, file_routes)
    no_route = (candidates.join(routed.select("dataset", "zone", "path"),
                                ["dataset", "zone", "path"], "left_anti")
                .select("dataset", "zone", "path", F.lit("no_route").alias("reason")))

    listing = zone_objects.select("zone", "path")
    raw = routed.where(F.col("zone") == "RAW").select("dataset", "path")
    missing = []
    for zone, reason in (("CERT", "missing_in_cert"), ("ANALYTIC", "missing_in_analytic")):
        present = listing.where(F.col("zone") == zone).select("path")
        missing.append(raw.join(present, "path", "left_anti")
                       .select("dataset", F.lit(zone).alias("zone"), "path", F.lit(reason).alias("reason")))

    layouts = config_select(target_schema, ["target_table"])
    no_layout = (routed.join(config_broadcast(layouts), "target_table", "left_anti")
                 .select("dataset", "zone", "path", F.lit("no_table_layout").alias("reason")))
    return reduce(DataFrame.unionByName, [no_route, *missing, no_layout]).distinct()
