"""Table hygiene: removing rows by key or predicate, and quarantining unusable scored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.operators.ranking import BROADCAST_MAX_ROWS

SALT_BUCKETS = 32


def remove_by_keys(table: DataFrame, keys: DataFrame, key: str, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Drop every ``table`` row whose ``key`` appears in ``keys`` (repeats count once).

    A small key list is broadcast after its size is checked. A large one is joined with the
    table side salted by a hash of the whole row, and the key side replicated once per salt
    bucket, so a hot key (one patient holding a tenth of the rows) spreads over many tasks.
    The salt is a deterministic hash, so a recomputed task assigns the same buckets.
    """
    columns = table.columns
    distinct_keys = keys.select(key).where(F.col(key).isNotNull()).distinct()
    if distinct_keys.count() <= BROADCAST_MAX_ROWS:
        return table.join(F.broadcast(distinct_keys), [key], "left_anti").select(*columns)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(salt_buckets)).cast("int")
    salted_table = table.withColumn("__salt", salt)
    salted_keys = distinct_keys.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_table.join(salted_keys, [key, "__salt"], "left_anti").select(*columns)


def remove_where(table: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where ``predicate`` is true; rows where it is NULL stay, as in a SQL DELETE."""
    return table.filter(~F.coalesce(predicate, F.lit(False)))


def score_problem(score: str = "score", label: str = "label") -> Column:
    """Why a scored row cannot be ranked or counted, or NULL when it is valid."""
    s, y = F.col(score), F.col(label)
    return (F.when(s.isNull() | F.isnan(s), F.lit("missing score"))
            .when((s < 0) | (s > 1), F.lit("score out of range"))
            .when(y.isNull() | ~y.isin(0, 1), F.lit("missing or bad label")))


def split_valid(scores: DataFrame, score: str = "score", label: str = "label",
                reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Valid rows unchanged, and the other rows with the reason they were set aside."""
    tagged = scores.withColumn(reason_col, score_problem(score, label))
    valid = tagged.filter(F.col(reason_col).isNull()).drop(reason_col)
    return valid, tagged.filter(F.col(reason_col).isNotNull())


def write_new_table(df: DataFrame, destination: str, sources: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new ``destination`` and read it back.

    Refuses to write over any path the result was read from, so a removal never overwrites
    the table it is still reading.
    """
    dest = destination.rstrip("/")
    for src in sources:
        if src.rstrip("/") == dest:
            raise ValueError(f"refusing to overwrite the input table {src}")
    df.write.mode("errorifexists").parquet(dest)
    return df.sparkSession.read.parquet(dest)
