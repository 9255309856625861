"""Contact tracing on hospital wards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clinspark.functions.numeric import floor_div

DAY = 86_400_000_000  # microseconds


def _by_day(spans: DataFrame) -> DataFrame:
    """Cut spans (``start`` and ``end`` in microseconds) at UTC midnights; ``day`` numbers the days."""
    day = lambda moment: floor_div(moment, F.lit(DAY).cast("bigint"))
    return (spans.withColumn("day", F.explode(F.sequence(day(F.col("start")), day(F.col("end") - 1))))
            .withColumn("start", F.greatest("start", F.col("day") * DAY)).withColumn("end", F.least("end", (F.col("day") + 1) * DAY)))


def infectious_times(sources: DataFrame) -> DataFrame:
    """When each ward held a source, day by day, and the only one (``sole``) while there was just one.

    ``sources`` has ``wardid``, ``subject_id``, ``day``, ``start`` and ``end``. Entries and exits are summed in order of time,
    with their patients' ids: the sum of ids names the patient while one is present. Neighbouring times with the same
    answer are joined, so a ward full of sources has few rows.
    """
    own = Window.partitionBy("wardid", "day", "subject_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    once = sources.withColumn("start", F.greatest("start", F.max("end").over(own))).where("start < end")
    who = F.col("subject_id").cast("decimal(20,0)")
    moves = once.select("wardid", "day", F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("present"), who.alias("who")),
                                                          F.struct(F.col("end").alias("at"), F.lit(-1).alias("present"), (-who).alias("who")))))
    in_order = Window.partitionBy("wardid", "day").orderBy("at")
    times = (moves.groupBy("wardid", "day", "at").agg(F.sum("present").alias("present"), F.sum("who").alias("who"))
             .select("wardid", "day", "at", F.sum("present").over(in_order).alias("present"), F.sum("who").over(in_order).alias("who"),
                     F.lead("at").over(in_order).alias("until"))
             .where("present > 0").withColumn("sole", F.when(F.col("present") == 1, F.col("who").cast("bigint"))))
    same = F.lag("until").over(in_order).eqNullSafe(F.col("at")) & F.lag("sole").over(in_order).eqNullSafe(F.col("sole"))
    return (times.withColumn("first", (~same).cast("int")).withColumn("run", F.sum("first").over(in_order))
            .groupBy("wardid", "day", "run", "sole").agg(F.min("at").alias("source_start"), F.max("until").alias("source_end")).drop("run"))


def ward_infection_exposure(transfers: DataFrame, labs: DataFrame, positive: str = "POS") -> DataFrame:
    """Ward stays during which another patient who had tested positive was in the same ward.

    A lab result is positive if its value begins with ``positive``; its admission's ward stays are sources from then on.
    ``exposed_hours`` counts time shared with several sources once. Stays meet the ward's infectious
    times of a day, not each source, so pairs of patients are never formed.
    """
    micros = lambda name: F.unix_micros(name)
    stays = (transfers.select("row_id", "subject_id", "hadm_id", F.col("curr_wardid").alias("wardid"), micros("intime").alias("start"), micros("outtime").alias("end"))
             .dropna().where("start < end").dropDuplicates(["row_id"]))
    tested = labs.where(F.col("value").startswith(positive)).groupBy("hadm_id").agg(F.min(micros("charttime")).alias("positive_from"))
    sources = (stays.join(tested, "hadm_id").where("end > positive_from")
               .select("wardid", "subject_id", F.greatest("start", "positive_from").alias("start"), "end"))
    shared = (_by_day(stays).join(infectious_times(_by_day(sources)), ["wardid", "day"])
              .where("start < source_end AND source_start < end AND NOT sole <=> subject_id")
              .withColumn("start", F.greatest("start", "source_start")).withColumn("end", F.least("end", "source_end")))
    return (shared.groupBy("row_id", "subject_id", "hadm_id", "wardid").agg(F.min("start").alias("start"), F.sum(F.col("end") - F.col("start")).alias("shared"))
            .select("row_id", "subject_id", "hadm_id", "wardid", F.timestamp_micros("start").alias("first_exposure"), (F.col("shared") / F.lit(3.6e9)).alias("exposed_hours")))
