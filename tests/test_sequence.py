"""Id gaps against a brute-force scan."""

from hypothesis import given, settings
from hypothesis import strategies as st

from hopcount.operators.sequence import sequence_gaps


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=400), max_size=60))
def test_gaps_match_brute_force(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = sorted(tuple(r) for r in sequence_gaps(df, "id", partitions=3).collect())
    s = sorted(set(ids))
    expected = [(a + 1, b - 1, b - a - 1) for a, b in zip(s, s[1:]) if b - a > 1]
    assert got == expected
