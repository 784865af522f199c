"""Correlations of many columns with missing values equal a plain computation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from scorewise.operators.evaluation import correlation_matrix


def test_hundreds_of_columns_with_missing_values(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(1e6, 1.0, (300, 300)) + rng.normal(0, 1, (300, 1))
    values[rng.random(values.shape) < 0.2] = np.nan
    values[:, 7], values[:, 8] = 0.1, np.nan
    table = pd.DataFrame(values, columns=[f"c{i}" for i in range(300)])
    got = correlation_matrix(spark.createDataFrame(table).repartition(3), list(table.columns)).toPandas()
    wide = got.pivot(index="column_x", columns="column_y", values="correlation").loc[table.columns, table.columns].to_numpy(float)
    wanted = table.corr().to_numpy(copy=True)
    wanted[7], wanted[:, 7] = np.nan, np.nan  # a constant column
    assert wide == pytest.approx(wanted, abs=1e-9, nan_ok=True)


def test_no_rows_and_one_row(spark):
    for rows in ([], [(1.0, True)]):
        got = correlation_matrix(spark.createDataFrame(rows, "a double, b boolean"), ["a", "b"]).collect()
        assert sorted((r.column_x, r.column_y, r.correlation) for r in got) == [("a", "a", None), ("a", "b", None), ("b", "a", None), ("b", "b", None)]
