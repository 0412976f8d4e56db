"""Expressions that shape report values: run stamps, hop losses, verdicts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default processing stamp. Reports carry the run's time as text; pinning it
# keeps reruns and comparisons reproducible. Pass ``run_ts`` to stamp a run.
DEFAULT_RUN_TS = "2025-03-21 04:05:06"


def run_timestamp(run_ts: str | None) -> Column:
    """The run's timestamp (UTC) as a literal column."""
    return F.to_timestamp(F.lit(run_ts or DEFAULT_RUN_TS))


def processed_date_time(run_ts: str | None) -> Column:
    """Reconciliation stamp, e.g. ``21/03/2025 T 04:05:06``."""
    return F.date_format(run_timestamp(run_ts), "dd/MM/yyyy 'T' HH:mm:ss")


def processed_date(run_ts: str | None) -> Column:
    return F.to_date(run_timestamp(run_ts))


def processed_time(run_ts: str | None) -> Column:
    """Failure-report time text, e.g. ``04:05-06`` (minutes and seconds joined by ``-``)."""
    return F.date_format(run_timestamp(run_ts), "HH:mm-ss")


def match_status(analytic: Column, warehouse: Column) -> Column:
    return F.when(analytic == warehouse, F.lit("Match")).otherwise(F.lit("Not Match"))


def verdict_columns(has_analytic: Column, analytic: Column, warehouse: Column) -> dict[str, Column]:
    """BQ_STATUS, BQ_FAILED and REASON; empty, 0 and empty without an ANALYTIC copy."""
    status = match_status(analytic, warehouse)
    return {
        "BQ_STATUS": F.when(has_analytic, status).otherwise(F.lit("")),
        "BQ_FAILED": F.when(has_analytic, F.abs(analytic - warehouse)).otherwise(F.lit(0)).cast("bigint"),
        "REASON": F.when(has_analytic, F.format_string(
            "%s: ana_records(%d) vs. BQ_count(%d)", status, analytic, warehouse)).otherwise(F.lit("")),
    }


def normalized_api(api_name: str | Column) -> Column:
    """API name trimmed and lower-cased; null or empty becomes ``(none)``."""
    c = F.col(api_name) if isinstance(api_name, str) else api_name
    t = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.when(t.isNull() | (t == ""), F.lit("(none)")).otherwise(t)
