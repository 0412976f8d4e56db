"""File selection and the three routing rules."""

import datetime as dt

from hopcount.operators import routing

OBJ = "object_id bigint, bucket string, zone string, path string, updated_at timestamp, content_type string"
ROUTES = "dataset string, prefix string, route_key string, target_table string, cadence string, key_rule string"


def objects(spark, paths, zone="RAW"):
    t = dt.datetime(2025, 3, 21)
    return spark.createDataFrame([(i, "b", zone, p, t, None) for i, p in enumerate(paths)], OBJ)


def test_last_token_and_strip_rules(spark):
    objs = objects(spark, ["r/LIGHTS_2025-03-21_Capder.csv", "r/LPRVAL.csv", "r/LPRVAL_1.csv",
                           "r/LPRVAL.metadata.csv", "r/UP.CSV", "r/x/LIGHTS_Capder.schema.csv"])
    routes = spark.createDataFrame([
        ("LIGHTS", "LIGHTS_", "Capder", "T_CAP", "DAILY", "last_token"),
        ("LPR", "LPRVAL", "", "T_LPR", "MONTHLY", "strip"),
        ("LPR", "LPRVAL", "", "T_LPR", "MONTHLY", "strip")], ROUTES)
    last = routing.route_by_last_token(objs, routes).collect()
    assert [(r.file_name, r.route_key, r.target_table) for r in last] == \
        [("LIGHTS_2025-03-21_Capder.csv", "Capder", "T_CAP")]
    strip = routing.route_by_prefix(objs, routes).collect()
    assert [(r.file_name, r.route_key) for r in strip] == [("LPRVAL.csv", "")]


def test_name_rule_needs_both_lookups(spark):
    objs = objects(spark, ["a/F_Vehicles.csv", "a/F_Technical.csv", "a/F_Other.csv"])
    routes = spark.createDataFrame([("FULL", None, "Vehicles", "T_VEH", "DAILY", "name")], ROUTES)
    files = spark.createDataFrame([("FULL", "F_Vehicles.csv", "Vehicles"), ("FULL", "F_Technical.csv", "Technical")],
                                  "dataset string, file_name string, route_key string")
    got = routing.route_by_name(objs, routes, files).collect()
    assert [(r.file_name, r.target_table) for r in got] == [("F_Vehicles.csv", "T_VEH")]
