"""Report jobs: narratives, report lists and printable measures.

These jobs format whole tables with native column expressions; no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.functions import dates, numbers, text
from scorewise.tables import read_table

LIST_KEYS = ["report_id", "list_name"]


def month_end_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each report measure's month end ``month_shift`` months from its period date."""
    m = read_table(spark, folder, "report_measures")
    return m.select("measure_id", "period_date", "month_shift",
                    dates.month_end_shift(F.col("period_date"), F.col("month_shift")).alias("period_end"))


def previous_month_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The three-letter name of the month before the one each measure's period names."""
    m = read_table(spark, folder, "report_measures")
    return m.select("measure_id", "period_month",
                    dates.previous_month_label(F.col("period_month")).alias("previous_month"))


def abbreviated_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Measure values with a K, M, B, T or P suffix."""
    m = read_table(spark, folder, "report_measures")
    return m.select("measure_id", "value", numbers.abbreviated(F.col("value")).alias("abbreviated"))


def separated_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Measure values rounded to their places, as integers grouped by spaces."""
    m = read_table(spark, folder, "report_measures")
    return m.select("measure_id", "value", "decimals",
                    numbers.separated(F.col("value"), F.col("decimals")).alias("separated"))


def rounded_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Rates to one decimal and integer patient counts as plain text."""
    m = read_table(spark, folder, "report_measures")
    return m.select("measure_id", numbers.one_decimal(F.col("value")).alias("value_text"),
                    numbers.integer_text(F.col("patients")).alias("patients_text"))


def measure_formatting_report(spark: SparkSession, folder: str) -> DataFrame:
    """One printable line of labels and formatted numbers per report measure."""
    m = read_table(spark, folder, "report_measures")
    return m.select(
        "measure_id", "report_id", "measure_name",
        dates.month_end_shift(F.col("period_date"), F.col("month_shift")).alias("period_end"),
        dates.previous_month_label(F.col("period_month")).alias("previous_month"),
        numbers.abbreviated(F.col("value")).alias("abbreviated"),
        numbers.separated(F.col("value"), F.col("decimals")).alias("separated"),
        numbers.one_decimal(F.col("value")).alias("value_text"),
    )


def render_markup(spark: SparkSession, folder: str) -> DataFrame:
    """Narrative templates rendered to HTML for channel 'HTML'; other channels unchanged."""
    n = read_table(spark, folder, "narratives")
    return n.select("narrative_id", "channel",
                    text.render_markup(F.col("template"), F.col("channel")).alias("rendered"))


def unknown_markup_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each markup token that has no replacement in its narrative's channel."""
    return text.unknown_token_counts(read_table(spark, folder, "narratives"))


def _lists(spark: SparkSession, folder: str) -> DataFrame:
    return text.ordered_items(read_table(spark, folder, "list_entries"), LIST_KEYS)


def bulleted_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One ``[UL][LI]..[/LI][/UL]`` list per report list."""
    return _lists(spark, folder).select(*LIST_KEYS, text.bulleted_list(F.col("items")).alias("text"))


def newline_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One text per report list with ``[NL][NL]`` after every item."""
    return _lists(spark, folder).select(*LIST_KEYS, text.newline_list(F.col("items")).alias("text"))


def strip_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """List items with every white-space character removed."""
    e = read_table(spark, folder, "list_entries")
    return e.select("entry_id", text.strip_whitespace(F.col("item")).alias("item_clean"))


def narrative_report(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Markup, HTML and plain forms per report list, plus the markup tokens HTML cannot replace."""
    markup = text.bulleted_list(F.col("items"))
    out = lists.select(*LIST_KEYS, markup.alias("markup"),
                       text.render_markup(markup, F.lit("HTML")).alias("html"),
                       text.newline_list(F.col("items")).alias("plain"))
    unknown = text.unknown_token_counts(out.select(F.col("markup").alias("template"),
                                                   F.lit("HTML").alias("channel")))
    return out, unknown
