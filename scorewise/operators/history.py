"""What happened to a patient before each stay, also where one patient holds much of the table.

All admissions, discharges and look-back times of a patient form one timeline. Running totals along it are cut into
ranges of time, so that the stays of one patient spread over many tasks, and each stay reads its answers from the
timeline by equality: how many admissions lie before a time, and which discharge was the last one before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.operators.ranking import checkpoint_reliably, running_totals

MICROS_PER_DAY = 86_400_000_000


def micros(timestamp: str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, whatever the session's time zone."""
    since = f"(CAST({timestamp} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    return F.expr(f"extract(DAY FROM {since}) * 86400000000L + extract(HOUR FROM {since}) * 3600000000L"
                  f" + extract(MINUTE FROM {since}) * 60000000L + CAST(extract(SECOND FROM {since}) * 1000000 AS BIGINT)")


def with_history(stays: DataFrame, days: int = 365, patient: str = "patient_id", admitted: str = "admit_ts",
                 discharged: str = "discharge_ts") -> DataFrame:
    """Add ``stays_last_year`` and ``days_since_discharge`` to a table with one row per stay.

    ``stays_last_year`` counts the patient's stays admitted before this one by at most ``days`` times 24 hours.
    ``days_since_discharge`` runs from the patient's latest discharge before this admission, and is NULL without one.
    Stays admitted at the same moment don't count for each other. A NULL patient has no history, and neither has a
    stay without an admission time.
    """
    stays = checkpoint_reliably(stays.withColumns({"_at": micros(admitted), "_left": micros(discharged)}))
    events = [stays.select(patient, F.col("_at").alias("_time"), F.lit(1).alias("_admitted"), F.lit(0).alias("_discharged")),
              stays.select(patient, F.col("_at") - days * MICROS_PER_DAY, F.lit(0), F.lit(0)),
              stays.select(patient, "_left", F.lit(0), F.lit(1))]
    timeline = (reduce(DataFrame.union, events).where(F.col(patient).isNotNull() & F.col("_time").isNotNull())
                .groupBy(patient, "_time").agg(F.sum("_admitted").alias("_admitted"), F.max("_discharged").alias("_discharged")))
    # microseconds of any date up to the year 2255 are exact as doubles
    timeline = checkpoint_reliably(running_totals(checkpoint_reliably(timeline), [patient], "_time", ["_admitted", "_discharged"],
                                                  descending=False).select(
        F.col(patient).alias("_patient"), F.col("_time").cast("long").alias("_time"), "_discharged",
        (F.col("cum__admitted") - F.col("_admitted")).alias("_stays"), (F.col("cum__discharged") - F.col("_discharged")).alias("_left_before")))
    now = timeline.select(F.col("_patient").alias("_p1"), F.col("_time").alias("_t1"), F.col("_stays").alias("_until"), "_left_before")
    then = timeline.select(F.col("_patient").alias("_p2"), F.col("_time").alias("_t2"), F.col("_stays").alias("_earlier"))
    exits = timeline.where("_discharged = 1").select(F.col("_patient").alias("_p3"), (F.col("_left_before") + 1).alias("_number"),
                                                     F.col("_time").alias("_last"))
    joined = (stays.join(now, (F.col(patient) == F.col("_p1")) & (F.col("_at") == F.col("_t1")), "left")
              .join(then, (F.col(patient) == F.col("_p2")) & (F.col("_at") - days * MICROS_PER_DAY == F.col("_t2")), "left")
              .join(exits, (F.col(patient) == F.col("_p3")) & (F.col("_left_before") == F.col("_number")), "left"))
    kept = [c for c in stays.columns if c not in ("_at", "_left", "stays_last_year", "days_since_discharge")]
    return joined.select(*kept, F.coalesce(F.col("_until") - F.col("_earlier"), F.lit(0)).cast("long").alias("stays_last_year"),
                         ((F.col("_at") - F.col("_last")) / MICROS_PER_DAY).alias("days_since_discharge"))
