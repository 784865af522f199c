"""Folder and catalog sources and sinks: publishing, landing, folder reads and table writes."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import uuid

import pytest

from pyspark.sql import functions as F

from scorewise.sources import database as db

TS = dt.datetime(2024, 5, 1, 12, 30, 15, 123456)


@pytest.fixture()
def schema_name(spark, scratch_dir):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{os.path.join(scratch_dir, name)}'")
    return name


def test_write_modes(spark, schema_name):
    rows = spark.createDataFrame([(1, "a", 5.0), (2, "", None), (3, None, 20.0)], "id long, name string, amount double")
    table = f"{schema_name}.items"
    db.write_table(rows, table, "replace")
    db.write_table(rows, table, "replace")
    assert spark.table(table).count() == 3
    db.write_table(rows, table, "append")
    assert spark.table(table).count() == 6
    with pytest.raises(Exception):
        db.write_table(rows, table, "fail")
    assert spark.table(table).count() == 6
    assert spark.table(table).filter(F.col("name") == "").count() == 2
    assert spark.table(table).filter(F.col("name").isNull()).count() == 2


def test_queries_pieces_and_batches(spark, schema_name):
    source = spark.createDataFrame([(i, f"n{i}", decimal.Decimal(i) * decimal.Decimal("1.5")) for i in range(1, 2501)]
                                   + [(7, "n7", decimal.Decimal("10.50"))],
                                   "id long, name string, amount decimal(12,2)")
    table = f"{schema_name}.source"
    source.write.saveAsTable(table)
    scanned = db.read_query(spark, f"SELECT id, amount FROM {table} WHERE id <= 10")
    assert dict(scanned.dtypes)["amount"] == "double" and scanned.count() == 11
    pieces = db.read_in_pieces(spark, table, "id", rows_per_piece=1000)
    assert sorted(pieces.collect()) == sorted(db.decimals_as_doubles(source).collect())
    starts = db.piece_starts(spark, table, "id", 100)
    assert starts[0] == 1 and len(starts) == 26
    sizes = [spark.table(table).where(condition).count() for condition in db.piece_conditions("id", starts)]
    assert sum(sizes) == 2501 and max(sizes) <= 101 and sizes[0] == 0
    scores = spark.createDataFrame([(1, float("nan")), (2, 0.5), (3, None)], "id long, score double")
    db.write_in_batches(scores, f"{schema_name}.scores", batch_rows=2)
    assert sorted(spark.table(f"{schema_name}.scores").collect()) == sorted(
        spark.createDataFrame([(1, None), (2, 0.5), (3, None)], "id long, score double").collect())


def test_repeated_staging_rows_are_added_once(spark, schema_name):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id long, name string")
    staged = rows.coalesce(1).withColumn(db.STAGED_ROW, F.monotonically_increasing_id()).checkpoint()
    db.write_table(rows, f"{schema_name}.target", "fail")
    db.write_table(staged, f"{schema_name}.staging", "fail")
    db.write_table(staged, f"{schema_name}.staging", "append")      # a task that committed and then ran again
    db.insert_once(spark, f"{schema_name}.staging", f"{schema_name}.target", rows.columns)
    assert sorted(spark.table(f"{schema_name}.target").collect(), key=str) == sorted(rows.collect() * 2, key=str)
