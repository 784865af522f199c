"""Database sources and sinks: query scans, partitioned extracts and table writes.

With a JDBC ``url`` the work is pushed to the database: queries run there, partitioned reads
open one connection per piece and fetch ``fetchsize`` rows per round trip, writes insert
``batchsize`` rows per statement. Without a URL the session's table catalog is the database
(tables and schemas created with ``saveAsTable``), which is how lakehouse tables are read and
written.

Decimal columns are read as the nearest double (``coerce_float`` behaviour), since the
analytics downstream work in doubles.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewise.operators.ranking import checkpoint_reliably, rank_within

log = logging.getLogger(__name__)

CHUNK_ROWS = 10_000
STAGED_ROW = "staged_row"
_PIECE = "__piece"
WRITE_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Every decimal column as the nearest double; other columns unchanged."""
    return df.select(*[F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.DecimalType)
                       else F.col(f.name) for f in df.schema.fields])


def _jdbc(spark: SparkSession, url: str, properties: Mapping[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader


def read_query(spark: SparkSession, query: str, url: str | None = None,
               properties: Mapping[str, str] | None = None, fetch_rows: int = CHUNK_ROWS) -> DataFrame:
    """The result of ``query`` as a table, decimals as doubles.

    With ``url`` the query runs in the database (filters and projections stay there);
    otherwise it runs on the session catalog.
    """
    if url:
        df = _jdbc(spark, url, properties).option("query", query).option("fetchsize", fetch_rows).load()
    else:
        df = spark.sql(query)
    return decimals_as_doubles(df)


def piece_starts(spark: SparkSession, table: str, column: str, rows_per_piece: int = CHUNK_ROWS,
                 url: str | None = None, properties: Mapping[str, str] | None = None) -> list[int]:
    """Smallest value of the whole-number ``column`` in each piece of about ``rows_per_piece`` rows, in order.

    The database cuts its rows by rank, so pieces are even however unevenly the values lie. One number per piece
    comes back.
    """
    ranked = f"SELECT {column} AS v, ROW_NUMBER() OVER (ORDER BY {column}) AS r FROM {table} WHERE {column} IS NOT NULL"
    starts = read_query(spark, f"SELECT DISTINCT v FROM ({ranked}) ranked WHERE MOD(r, {int(rows_per_piece)}) = {1 % int(rows_per_piece)}",
                        url, properties)
    return sorted(int(row[0]) for row in starts.collect())


def piece_conditions(column: str, starts: Sequence[int]) -> list[str]:
    """SQL conditions that put every row into exactly one piece; NULLs have one of their own."""
    below = [f"{column} < {stop}" for stop in starts[1:]] + [f"{column} IS NOT NULL"]
    return [f"{column} IS NULL", *(f"{column} >= {start} AND {end}" for start, end in zip(starts, below))]


def read_in_pieces(spark: SparkSession, table: str, column: str, rows_per_piece: int = CHUNK_ROWS,
                   url: str | None = None, properties: Mapping[str, str] | None = None,
                   log_pieces: bool = True, connections: int = 16) -> DataFrame:
    """Read a large table (or ``(subquery) alias``) in pieces and combine them, decimals as doubles.

    A database is read in ranges of the whole-number ``column`` that hold about ``rows_per_piece`` rows each
    (more where one value has more), over at most ``connections`` connections at a time. A catalog table is
    spread over ranges of the column instead. A retried task reads its pieces again, and Spark keeps only one
    attempt's rows. With ``log_pieces`` the rows are stored as they are read, and the row count of each piece
    and in total is logged from there, so that the source is read once.
    """
    if url:
        conditions = piece_conditions(column, piece_starts(spark, table, column, rows_per_piece, url, properties))
        fetched = {**(properties or {}), "fetchsize": str(rows_per_piece)}
        df = spark.read.jdbc(url, table, predicates=conditions, properties=fetched)
        df = df.withColumn(_PIECE, F.spark_partition_id()).coalesce(connections)
    else:
        pieces = max(1, math.ceil(spark.table(table).count() / rows_per_piece))
        df = spark.table(table).repartitionByRange(pieces, column).withColumn(_PIECE, F.spark_partition_id())
    df = decimals_as_doubles(df)
    if log_pieces:
        df = checkpoint_reliably(df)
        counts = df.groupBy(_PIECE).count().orderBy(_PIECE)
        total = 0
        for row in counts.toLocalIterator():                   # one row per piece
            total += row["count"]
            log.info("piece %d: %d rows", row[_PIECE], row["count"])
        log.info("read %d rows in pieces of about %d", total, rows_per_piece)
    return df.drop(_PIECE)


def write_table(df: DataFrame, table: str, mode: str = "fail", url: str | None = None,
                properties: Mapping[str, str] | None = None, batch_rows: int | None = None,
                index_col: str | None = None, index_order: list | None = None) -> None:
    """Write ``df`` to ``schema.table`` with mode ``fail``, ``replace`` or ``append``.

    ``fail`` raises when the table exists and leaves it unchanged. With ``batch_rows`` a JDBC
    write inserts that many rows per batch. ``index_col`` adds a 0-based row position along
    ``index_order`` (only when asked for).
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}")
    if index_col:
        df = rank_within(df, [], index_order or [], index_col).withColumn(index_col, F.col(index_col) - 1)
    if url:
        writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(WRITE_MODES[mode])
        for k, v in (properties or {}).items():
            writer = writer.option(k, v)
        if batch_rows:
            writer = writer.option("batchsize", batch_rows)
        writer.save()
    else:
        df.write.mode(WRITE_MODES[mode]).saveAsTable(table)
    log.info("wrote %s with mode %s", table, mode)


def execute(spark: SparkSession, statement: str, url: str | None = None, properties: Mapping[str, str] | None = None) -> None:
    """Run one statement where the tables live: in the database at ``url``, or in the session catalog."""
    if not url:
        spark.sql(statement)
        return
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.close()
    finally:
        conn.close()


def insert_once(spark: SparkSession, staging: str, table: str, columns: Sequence[str], url: str | None = None,
                properties: Mapping[str, str] | None = None) -> None:
    """Add the rows of a staging table to ``table`` in one statement, each ``staged_row`` number once."""
    names = ", ".join(columns)
    execute(spark, f"INSERT INTO {table} ({names}) SELECT {names} FROM (SELECT {names}, ROW_NUMBER() OVER "
                   f"(PARTITION BY {STAGED_ROW} ORDER BY {STAGED_ROW}) AS copy_number FROM {staging}) staged WHERE copy_number = 1",
            url, properties)


def write_in_batches(df: DataFrame, table: str, batch_rows: int = CHUNK_ROWS, url: str | None = None,
                     properties: Mapping[str, str] | None = None) -> None:
    """Append ``df`` to ``table`` in batches of at most ``batch_rows`` rows, none of them twice.

    With JDBC the rows are numbered and stored first, then go in batches to a staging table of their own.
    A task that runs again may repeat rows there, with the same numbers. One last statement moves each number
    to ``table`` once, and the staging table is dropped. On the catalog every written file holds at most
    ``batch_rows`` rows and files are committed once per job. NaN scores are stored as NULL, as SQL databases do.
    """
    clean = df.select(*[F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name)
                        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
                        for f in df.schema.fields])
    if url:
        staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
        numbered = checkpoint_reliably(clean.withColumn(STAGED_ROW, F.monotonically_increasing_id()))
        write_table(clean.limit(0), table, "append", url, properties)          # creates the table if it is missing
        write_table(numbered, staging, "fail", url, properties, batch_rows=batch_rows)
        insert_once(spark=df.sparkSession, staging=staging, table=table, columns=clean.columns, url=url, properties=properties)
        execute(df.sparkSession, f"DROP TABLE {staging}", url, properties)
    else:
        clean.write.mode("append").option("maxRecordsPerFile", batch_rows).saveAsTable(table)
    log.info("appended to %s in batches of at most %d rows", table, batch_rows)


def delete_rows(spark: SparkSession, table: str, predicate: str, url: str | None = None,
                properties: Mapping[str, str] | None = None) -> None:
    """Run ``DELETE FROM table WHERE predicate`` where the table lives.

    Catalog tables in formats without row deletes are not changed in place; use
    :func:`scorewise.operators.cleaning.remove_where` and write the kept rows to a new table.
    """
    execute(spark, f"DELETE FROM {table} WHERE {predicate}", url, properties)


def extract_snapshot(spark: SparkSession, table: str, column: str, raw_dir: str, url: str | None = None,
                     properties: Mapping[str, str] | None = None, rows_per_piece: int = CHUNK_ROWS) -> DataFrame:
    """Extract a source table into the raw layer as one Parquet snapshot and return it read back.

    The source is read in pieces (:func:`read_in_pieces`); the snapshot replaces any earlier one
    at ``raw_dir`` through Spark's job commit, so a rerun leaves one snapshot, never two copies.
    """
    rows = read_in_pieces(spark, table, column, rows_per_piece, url, properties, log_pieces=False)
    rows.write.mode("overwrite").parquet(raw_dir)
    snapshot = spark.read.parquet(raw_dir)
    log.info("extracted %d rows from %s into %s", snapshot.count(), table, raw_dir)
    return snapshot
