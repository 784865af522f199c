"""Measure formatting on the sample tables against a plain-Python statement of the same rules."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import os
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from scorewise.functions import numbers
from scorewise.plans import reports

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def finite(x):
    return x is not None and math.isfinite(x)


def abbreviated(x):
    if not finite(x):
        return None
    if x < 1000:
        return str(int(x))
    for suffix in ("K", "M", "B", "T", "P"):
        x = x / 1000.0
        if x < 1000 or suffix == "P":
            return f"{x:.1f}{suffix}"


def separated(x, places):
    if not finite(x) or places is None:
        return None
    return f"{int(round(x, places)):,}".replace(",", " ")


def one_decimal(x):
    if not finite(x):
        return None
    return repr(x) if abs(x) >= 1e16 else f"{x:.1f}"


def period_end(d, shift):
    if d is None or shift is None:
        return None
    months = d.year * 12 + (d.month - 1) + shift
    year, month = divmod(months, 12)
    return dt.date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def previous_month(name):
    if name is None or name[:3] not in MONTHS:
        return None
    return MONTHS[MONTHS.index(name[:3]) - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_formatting_report_matches_python(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    rows = pq.read_table(os.path.join(path, "report_measures.parquet")).to_pylist()
    expected = {r["measure_id"]: (r["report_id"], r["measure_name"], period_end(r["period_date"], r["month_shift"]),
                                  previous_month(r["period_month"]), abbreviated(r["value"]),
                                  separated(r["value"], r["decimals"]), one_decimal(r["value"]))
                for r in rows}
    got = {r["measure_id"]: tuple(r)[1:] for r in reports.measure_formatting_report(spark, path).collect()}
    assert got.keys() == expected.keys()
    bad = [(k, got[k], expected[k]) for k in got if got[k] != expected[k]]
    assert not bad, bad[:3]


def test_far_places_round_exactly(spark):
    values = [0.0, 1.0, -4.9e18, 5e18, 5.1e18, 1.5e19, 2.5e19, -9.96e19, 9.5e19, 9.99e22, 1.2345e30, 1e300, 1.5e308]
    rows = [(v, p) for v in values for p in (-19, -20, -22, -30, -300, -308, -309, -2_000_000_000, -2_147_483_648)]
    frame = spark.createDataFrame(rows, "x double, places int")
    for r in frame.withColumn("text", numbers.separated(F.col("x"), F.col("places"))).collect():
        step = 10 ** min(-r.places, 310)
        expected = round(Fraction(int(r.x), step)) * step           # ties to even, on whole numbers
        assert r.text == f"{expected:,}".replace(",", " "), (r.x, r.places)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_separated_and_percentages_match_python(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    rows = {r["measure_id"]: r for r in pq.read_table(os.path.join(path, "report_measures.parquet")).to_pylist()}
    for r in reports.separated_measures(spark, path).collect():
        assert r["separated"] == separated(rows[r["measure_id"]]["value"], rows[r["measure_id"]]["decimals"])
    for r in reports.rounded_percentages(spark, path).collect():
        src = rows[r["measure_id"]]
        assert r["value_text"] == one_decimal(src["value"])
        assert r["patients_text"] == (None if src["patients"] is None else str(src["patients"]))
