"""Report text and number formatting as column expressions, on worked examples and odd values."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from scorewise.functions import dates, numbers, text


def one_column(spark, values, type_name, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_name}")
    return [r["out"] for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def test_render_markup(spark):
    df = spark.createDataFrame(
        [("HTML", "[LI]a[/LI]"), ("HTML", "a[NL][X]"), ("HTML", "[[NL]]"), ("HTML", "[[NL]] [NL]"),
         ("html", "[LI]a[/LI]"), (None, "[NL]"), ("HTML", None), ("HTML", "[BOLD]b[/BOLD]"),
         ("HTML", "[NL\n]")],
        "channel string, template string")
    got = [r["out"] for r in df.select(text.render_markup(F.col("template"), F.col("channel")).alias("out")).collect()]
    assert got == ["<li>a</li>", "a<br/> [X]", "[[NL]]", "[<br/> ] <br/> ", "[LI]a[/LI]", "[NL]", None,
                   '<span style="font-weight:bold">b</span> ', "[NL\n]"]


def test_unknown_tokens(spark):
    df = spark.createDataFrame([("HTML", "a[NL][X][X]"), ("SMS", "a[NL][X][X]"), ("HTML", None)],
                               "channel string, template string")
    got = {r["token"]: r["n"] for r in text.unknown_token_counts(df).collect()}
    assert got == {"X": 4, "NL": 1}


def test_lists(spark):
    # list items as a report would hold them, with a NULL item, an empty one and a NULL position
    df = spark.createDataFrame([(1, "a", 10, "b", 1), (2, "a", 0, "a", 1), (3, "a", None, "z", 1),
                                (4, "a", 5, None, 1), (5, "a", 7, "", 1), (6, "b", 1, None, 1)],
                               "entry_id long, list_name string, pos int, item string, report_id long")
    lists = {r["list_name"]: r["items"] for r in text.ordered_items(df, ["report_id", "list_name"]).collect()}
    assert lists == {"a": ["a", "", "b", "z"], "b": []}
    out = text.ordered_items(df, ["report_id", "list_name"]).select(
        "list_name", text.bulleted_list(F.col("items")).alias("ul"), text.newline_list(F.col("items")).alias("nl"))
    got = {r["list_name"]: (r["ul"], r["nl"]) for r in out.collect()}
    assert got["a"] == ("[UL][LI]a[/LI][LI][/LI][LI]b[/LI][LI]z[/LI][/UL]", "a[NL][NL][NL][NL]b[NL][NL]z[NL][NL]")
    assert got["b"] == ("[UL][/UL]", "")


def test_strip_whitespace(spark):
    got = one_column(spark, [" a b\tc\n", "x y　z​", "   ", None], "string", text.strip_whitespace)
    assert got == ["abc", "xyz​", "", None]


def test_abbreviated(spark):
    values = [999.9, -5000.0, 1150.0, 1250.0, 999999.0, 2500000.0, 1e18, 0.0, float("nan"), float("inf"), None]
    got = one_column(spark, values, "double", numbers.abbreviated)
    assert got == ["999", "-5000", "1.1K", "1.2K", "1000.0K", "2.5M", "1000.0P", "0", None, None, None]


def test_separated(spark):
    df = spark.createDataFrame([(1234567.891, 2), (1234567.891, 0), (1234567.891, -3), (999.95, 1),
                                (-1234.5, 0), (float("nan"), 1), (None, 1)], "v double, d int")
    got = [r["out"] for r in df.select(numbers.separated(F.col("v"), F.col("d")).alias("out")).collect()]
    assert got == ["1 234 567", "1 234 568", "1 235 000", "1 000", "-1 234", None, None]


def test_one_decimal(spark):
    got = one_column(spark, [12.349, 0.15, 0.25, -0.04, 1e18, 3.7e20, float("-inf")], "double", numbers.one_decimal)
    assert got == ["12.3", "0.1", "0.2", "-0.0", "1e+18", "3.7e+20", None]


def test_months(spark):
    got = one_column(spark, ["January", "Sept", "Dec ", "march", " Feb", "JUNE", "Ja", None], "string",
                     dates.previous_month_label)
    assert got == ["Dec", "Aug", "Nov", None, None, None, None, None]
    df = spark.createDataFrame([(dt.date(2024, 1, 31), 1), (dt.date(2023, 3, 15), -1), (dt.date(2024, 2, 29), 12),
                                (None, 1), (dt.date(2024, 1, 1), None)], "d date, n int")
    ends = [r["e"] for r in df.select(dates.month_end_shift(F.col("d"), F.col("n")).alias("e")).collect()]
    assert ends == [dt.date(2024, 2, 29), dt.date(2023, 2, 28), dt.date(2025, 2, 28), None, None]


def test_no_python_udf_in_plans(spark):
    df = spark.createDataFrame([("HTML", "[NL]", 1.5)], "channel string, template string, v double")
    out = df.select(text.render_markup(F.col("template"), F.col("channel")), numbers.abbreviated(F.col("v")),
                    numbers.separated(F.col("v"), F.lit(1)), numbers.one_decimal(F.col("v")))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("value", [0.05, 0.95, 2.5, 1e15 + 0.5, -999.95])
def test_one_decimal_agrees_with_python(spark, value):
    assert one_column(spark, [value], "double", numbers.one_decimal) == [f"{value:.1f}"]
