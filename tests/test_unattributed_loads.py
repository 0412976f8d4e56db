"""Source files of loads without one, on tables built here."""

from feed_folder import ROOT, hours, write_feed

from hopcount.plans.warehouse import unattributed_loads


def test_the_file_with_most_vehicles_or_else_the_latest(spark):
    a, b = f"{ROOT}/2025030{{}}/F_A.csv", f"{ROOT}/2025030{{}}/F_B.csv"
    header = "h,h,h,h"
    files = [("ANALYTIC", a.format(1), hours(0), [header, "1,,,", "1,,,", "2,,,", "003,,,"]),
             ("ANALYTIC", a.format(2), hours(10), [header, "1,,,", "x,,,", "9,,,"]), ("ANALYTIC", a.format(3), hours(30), [header, "1,,,", "2,,,", "3,,,", "4,,,"]),
             ("ANALYTIC", a.format(4), hours(10), [header]), ("CERT", a.format(5), hours(1), ["1,,,", "2,,,", "3,,,", "4,,,"]),
             ("ANALYTIC", b.format(1), hours(0), [header, "1,7"])]
    load = lambda table, at, *ids: [(table, None, hours(at), i, v, 1.0) for i, v in enumerate(ids)]
    rows = [*load("T_A", 20, 1, 2, 3, 4, 4, None), *load("T_A", 10, 1), *load("T_A", 25, 77, None), *load("T_A", -1, 1), *load("T_A", 30, 1, 2, 3, 4),
            *load("T_B", 5, 7, 7), *load("T_X", 5, 7), ("T_A", "given", hours(21), 1, 1, 1.0)]
    got = {(r.target_table, r.load_ts): (r.source_uri, r.rows, r.share) for r in unattributed_loads(spark, write_feed(spark, files, warehouse_rows=rows)).collect()}
    uri = lambda path: f"analytic-b/{path}"
    assert got == {
        ("T_A", hours(20)): (uri(a.format(1)), 6, 0.5), ("T_A", hours(10)): (uri(a.format(2)), 1, 1.0), ("T_A", hours(25)): (uri(a.format(4)), 2, 0.0),
        ("T_A", hours(-1)): (None, 1, 0.0), ("T_A", hours(30)): (uri(a.format(3)), 4, 1.0), ("T_B", hours(5)): (uri(b.format(1)), 2, 1.0), ("T_X", hours(5)): (None, 1, 0.0)}
