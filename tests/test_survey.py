"""Control sums counted while lines are first read, against a plain count."""

from feed_folder import ROOT, hours, write_feed
from hopcount.plans import failure_report, quality

# Headers that are missing cells, numbers, short, or behind blank lines; made up for the test.
FILES = {
    "plain": (["veh_id,plate,amt,day", "1,AB,2.50,x", "2,CD,3,y"], {"veh_id": "3", "amt": "5.5"}),
    "numeric_header": (["7,8,9,10", "1,2,3,4", "1,2,3,"], {"veh_id": "2", "plate": "4", "amt": "6", "day": "4.0"}),
    "short_header": (["", "7", "1,2,3,4", "5,6"], {"veh_id": "6", "plate": "8", "amt": "3.0", "day": "4.0"}),
    "long_header": (["1" * 30 + ",a,b,c", "1,x,2,3"], {"veh_id": "1", "amt": "2", "day": "3"}),
    "long_number": (["a,b,c,d", "1,x," + "9" * 30 + ",3", "1,x,1,3"], {"veh_id": "2", "amt": "1" + "0" * 30, "day": "6"}),
    "spanning": (["a,b,c,d", '1,"x', '5,6",2,3', "1,y,2,3"], {"veh_id": "2", "amt": "4", "day": "6"}),
    "quoted": (["a,b,c,d", '"1","2",3,"4,5"'], {"veh_id": "1", "plate": "2", "amt": "3"}),
    "all_missing": (["a,b,c,d", "1,,NA,null"], {"veh_id": "1", "plate": "0.0", "amt": "0.0", "day": "0.0"}),
    "header_only": (["a,b,c,d"], {}),
    "empty": ([], {}),
}


def test_sums_of_odd_files(spark):
    at = hours(0)
    folder = write_feed(spark, [("ANALYTIC", f"{ROOT}/2025-03-01/F_{name}_A.csv", at, lines) for name, (lines, _) in FILES.items()],
                        feed_routes=[("DS", f"F_{name}_", "A", "T_A", "DAILY", "strip") for name in FILES])
    got = {name: {} for name in FILES}
    for r in quality.numeric_column_sums(spark, folder).collect():
        got[next(n for n in FILES if f"F_{n}_A" in r.path)][r.column_name] = r.sum_value
    assert got == {name: sums for name, (_, sums) in FILES.items()}


def test_failure_report_reads_spanning_cells_as_one(spark):
    lines = {"a": ["Failed null check,Failed null check", "", "x"], "b": ['1,"Failed null', 'check Failed Volume check"', "Failed Volume check"], "c": ["", " "]}
    folder = write_feed(spark, [("RAW", f"{ROOT}/2025-03-01/dq/F_{n}.csv", hours(0), text) for n, text in lines.items()])
    got = {r.FILENAME: (r.RECORDS, r.Failed_null_check, r.Failed_Volume_check) for r in failure_report.failure_report(spark, folder).collect()}
    assert got == {"F_a.csv": (2, 2, 0), "F_b.csv": (2, 0, 2)}
