"""Ranges of training features, and which of them are constant."""

import math

import pytest

from creditcast import jobs


def test_constant_feature_scan_equals_the_table_s_own_ranges(spark, sf0001):
    scan = jobs.constant_feature_scan(spark, sf0001).toPandas().set_index("feature")
    table = jobs.build_training_table(spark, sf0001).where("month < date'2016-11-01'").toPandas()
    assert len(scan) > 150
    for name, row in scan.iterrows():
        values = table[name].astype(float).dropna()
        assert row["constant"] == (values.nunique() < 2)
        assert values.empty or (row["min_value"], row["max_value"]) == pytest.approx((values.min(), values.max()))
