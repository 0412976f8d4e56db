import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from hopcount.session import build_session  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hopcount-tests-")
    s = build_session("local[4]", "hopcount-tests", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch}",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="hopcount-scratch-")


def lines_frame(spark, objects: dict[int, str]):
    """object_lines rows from whole texts: one row per physical line, numbered
    with gaps of 10 so that numbering need not be dense."""
    rows = []
    for oid, text in objects.items():
        if text == "":
            continue
        parts = text.split("\n")
        if text.endswith("\n"):
            parts = parts[:-1]
        rows += [(oid, (i + 1) * 10, line) for i, line in enumerate(parts)]
    return spark.createDataFrame(rows, "object_id bigint, line_no bigint, line string")
