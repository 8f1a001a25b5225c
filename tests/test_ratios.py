"""Each ratio policy on each kind of numerator and denominator."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollcall.functions import ratios

CASES = [  # (num, den)
    (5, 10),     # ordinary
    (30, 10),    # above 100 percent
    (5, 0),      # positive over zero
    (0, 0),      # zero over zero
    (None, 10),  # missing numerator
    (5, None),   # missing denominator
    (-5, 0),     # negative over zero
]

EXPECTED = {
    "guarded_ratio": [50.0, 300.0, None, None, None, None, None],
    "plain_ratio": [50.0, 300.0, None, None, None, None, None],
    "capped_ratio": [50.0, 100.0, None, None, 100.0, None, None],
    "clipped_ratio": [50.0, 100.0, 100.0, None, None, None, None],
    "filled_ratio": [50.0, 300.0, None, 0.0, None, None, None],
    "measure_ratio": [50.0, 300.0, 0.0, 0.0, None, 0.0, 0.0],
}


@pytest.mark.parametrize("policy", sorted(EXPECTED))
def test_policy_cells(spark, policy):
    df = spark.createDataFrame(list(enumerate(CASES)), "i int, c struct<num:bigint,den:bigint>")
    fn = getattr(ratios, policy)
    kwargs = {"scale": 100.0}
    out = df.select("i", fn(F.col("c.num"), F.col("c.den"), **kwargs).alias("r")).orderBy("i").collect()
    assert [r.r for r in out] == EXPECTED[policy]


def test_no_ansi_error_on_zero_division(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") in ("true", "True")
    df = spark.createDataFrame([(1, 0)], "n bigint, d bigint")
    assert df.select(ratios.plain_ratio("n", "d")).first()[0] is None
