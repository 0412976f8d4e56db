"""Failure messages that occur together, written out by hand."""

from feed_folder import hours, write_feed

from hopcount.plans.inventory import failure_patterns


def test_sets_count_for_all_their_subsets(spark):
    path = "vehdata/acct/dq/DS/rejects/20250301_rejects.csv"
    lines = ["id,reason", '1,"Failed null check, Failed CapId value",Failed null check', "2,Failed CapId value", "3,failed null check", "4,x Failed unique check!"]
    folder = write_feed(spark, [("RAW", path, hours(0), lines), ("CERT", path, hours(0), ["Failed null check"] * 2), ("ANALYTIC", path, hours(0), lines)])
    assert {tuple(r) for r in failure_patterns(spark, folder).collect()} == {
        ("RAW", "Failed null check", 1), ("RAW", "Failed CapId value", 2), ("RAW", "Failed CapId value; Failed null check", 1),
        ("RAW", "Failed unique check", 1), ("CERT", "Failed null check", 2)}
