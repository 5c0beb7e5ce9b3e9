"""Salted joins return exactly the rows of a plain join."""

from __future__ import annotations

from riffhouse.operators.skew import skewed_join
from tests.compare import same_rows


def test_salted_join_equals_plain_join(spark):
    # Made-up rows: key 1 is heavy on the large side, key 4 has no partner,
    # key 3 repeats on the small side, and one key is NULL.
    large = spark.createDataFrame(
        [(1, i) for i in range(500)] + [(2, 1), (3, 2), (4, 3), (None, 4)], "k long, v long"
    )
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "c2"), (None, "n")], "k long, w string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        salted = skewed_join(large, small, ["k"], how, salt_buckets=7, min_rows=50)
        plain = large.join(small, ["k"], how)
        assert salted.columns == plain.columns
        ok, detail = same_rows([tuple(r) for r in salted.collect()], [tuple(r) for r in plain.collect()])
        assert ok, detail
