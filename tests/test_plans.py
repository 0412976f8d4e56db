"""Plan shape: no Python UDFs, filters and projections reach the scans."""

import pytest

from compare import data_dir
from hopcount import session
from hopcount.operators import failures, measures
from hopcount.plans import failure_report, quality, reconcile


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_scan_reads_only_needed_columns(spark):
    folder = data_dir("sf0.001")
    text = plan_text(reconcile.reconcile_from_raw(spark, folder))
    assert "ReadSchema: struct<object_id:bigint,line_no:bigint,line:string>" in text
    assert "ReadSchema: struct<target_table:string>" in text


@pytest.mark.parametrize("job", [reconcile.reconcile_from_raw, reconcile.reconcile_any_zone, failure_report.failure_report])
def test_content_is_read_twice_at_most(spark, monkeypatch, job):
    """Readings behind stored tables count, too."""
    reads = []

    def counted(df):
        reads.append(plan_text(df).count("object_lines.parquet"))
        return session.cut_lineage(df)

    for module in (reconcile, failures, measures):
        monkeypatch.setattr(module, "cut_lineage", counted)
    reads.append(plan_text(job(spark, data_dir("sf0.001"))).count("object_lines.parquet"))
    assert sum(reads) == 2, reads
