"""The confidence band of a fitted line, against values worked out by hand."""

from math import sqrt

import pytest

from tessera.operators import stats


def band(spark, rows, points=5):
    return stats.fit_band(spark.createDataFrame(rows, "x double, y double"), "x", "y", points).orderBy("grid_index").collect()


def test_band_of_five_points(spark):
    got = band(spark, [(0.0, 1.0), (1.0, 3.0), (2.0, 2.0), (3.0, 5.0), (4.0, 4.0), (None, 9.0), (9.0, None)])
    assert [(r.grid_index, r.x) for r in got] == [(i + 1, float(i)) for i in range(5)]
    # slope 8/10, squared errors 3.6 in sum, Student's t for 3 degrees of freedom 3.182446
    half = [3.182446 * sqrt(3.6 / 3) * sqrt(1 / 5 + (x - 2) ** 2 / 10) for x in range(5)]
    assert [r.fitted for r in got] == pytest.approx([1.4 + 0.8 * x for x in range(5)])
    assert [r.upper - r.fitted for r in got] == pytest.approx(half, rel=1e-6)
    assert [r.fitted - r.lower for r in got] == pytest.approx(half, rel=1e-6)


def test_no_band_without_a_line(spark):
    assert band(spark, [(0.0, 1.0), (1.0, 2.0)]) == []
    assert band(spark, [(3.0, 1.0), (3.0, 2.0), (3.0, 4.0)]) == []
    assert band(spark, [(None, None)]) == []
