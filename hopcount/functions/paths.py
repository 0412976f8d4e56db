"""Column expressions over object paths (file name, folder, dates, roots)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DQ_SEGMENT = "/dq/"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: str | Column) -> Column:
    """Last ``/`` segment of a path, characters kept exactly."""
    return F.substring_index(_col(path), "/", -1)


def folder(path: str | Column) -> Column:
    """Second-to-last ``/`` segment, or null for a one-segment path."""
    parts = F.split(_col(path), "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))


def folder_date(folder_col: str | Column) -> Column:
    """Folder name sliced as ``[:4]-[4:6]-[6:]``, unvalidated (``202503`` gives ``2025-03-``)."""
    f = _col(folder_col)
    return F.concat(F.substring(f, 1, 4), F.lit("-"), F.substring(f, 5, 2), F.lit("-"),
                    F.substring(f, 7, 1 << 30))


def yyyymmdd(text: str | Column) -> Column:
    """Date from ``yyyyMMdd`` text, null unless it is exactly a valid date."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{8}\z"), F.try_to_date(t, "yyyyMMdd"))


def iso_date(text: str | Column) -> Column:
    """Date from ``yyyy-MM-dd`` text, null unless it is exactly a valid date."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def name_date(name: str | Column) -> Column:
    """The first eight characters of a file name read as ``yyyyMMdd``."""
    return yyyymmdd(F.substring(_col(name), 1, 8))


def is_csv(path: str | Column) -> Column:
    """Case-sensitive ``.csv`` suffix (``.CSV`` is not a CSV object)."""
    return _col(path).endswith(".csv")


def is_sidecar_name(name: str | Column) -> Column:
    n = _col(name)
    return n.endswith("schema.csv") | n.endswith("metadata.csv")


def is_data_file_name(name: str | Column) -> Column:
    """A ``.csv`` name that is neither a schema file nor a metadata sidecar."""
    n = _col(name)
    return is_csv(n) & ~is_sidecar_name(n)


def is_reject_path(path: str | Column) -> Column:
    """Reject files of the data-quality checks live under a ``/dq/`` folder."""
    return _col(path).contains(DQ_SEGMENT)


def delivery_root(path: str | Column) -> Column:
    """Path prefix up to and including the first ``/Files/``; null without one."""
    p = _col(path)
    pos = F.instr(p, "/Files/")
    return F.when(pos > 0, F.substring(p, F.lit(1), pos + F.lit(6)))


def delivery(path: str | Column) -> Column:
    """Path prefix up to and including the folder below the first ``/Files/``;
    null for a file that lies in no such folder."""
    p = _col(path)
    below = F.substring(p, F.length(delivery_root(p)) + 1, F.length(p))
    return F.when(below.contains("/"), F.concat(delivery_root(p), F.substring_index(below, "/", 1)))


def root_cadence(root: str | Column) -> Column:
    """Path segment before ``Files`` in a delivery root (``DAILY`` or ``MONTHLY``)."""
    parts = F.split(_col(root), "/")
    # A root ends in '/Files/', so its last element is '' and 'Files' is -2.
    return F.element_at(parts, -3)
