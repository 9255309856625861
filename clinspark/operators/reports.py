"""Aggregate reports over admissions, diagnoses, patients and ICU stays.

The joins here are one-to-many on admission or patient ids, and one id may
hold a large share of the rows. Each side is therefore aggregated to one
row per join key (with map-side combine) before the join, and the join
result is re-aggregated with multiplicities. The result equals counting
every joined pair, but no joined pair is materialised and a hot key costs
one row on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from clinspark.functions.numeric import ceil_div, floor_div, rounded_mean, rounded_percentage
from clinspark.functions.text import trimmed_code
from clinspark.functions.times import (DAYS_PER_GREGORIAN_YEAR, birth_year, length_of_stay,
                                       parse_extract_time, utc_year, whole_days_between)
from clinspark.operators.cohorts import distinct_rows, valid_stays


# ---------------------------------------------------------------------------
# Length of stay per diagnosis code

def _stay_per_admission_row(adm: DataFrame) -> DataFrame:
    """(hadm_id, stay, rows): admissions rows per admission and stay, copies counted."""
    return (adm.filter(F.col("hadm_id").isNotNull())
               .select("hadm_id", length_of_stay(parse_extract_time("admittime"),
                                                 parse_extract_time("dischtime")).alias("stay"))
               .groupBy("hadm_id", "stay").agg(F.count(F.lit(1)).alias("adm_rows")))


def _codes_per_admission(dx: DataFrame, code_col: str = "icd9_code") -> DataFrame:
    """(hadm_id, code, dx_rows): diagnosis rows per admission and stored code."""
    return (dx.filter(F.col("hadm_id").isNotNull())
              .groupBy("hadm_id", F.col(code_col).alias("diagnosis_code"))
              .agg(F.count(F.lit(1)).alias("dx_rows")))


def avg_los_by_diagnosis(adm: DataFrame, dx: DataFrame) -> DataFrame:
    """Mean calendar-day stay per stored diagnosis code over joined pairs.

    Every (admission row, diagnosis row) pair with equal non-NULL hadm_id
    counts, so stored copies count again. NULL stays are ignored and negative
    stays kept. The mean is rounded half away from zero to 2 decimals; NULL
    codes form one group.
    """
    # The mean over pairs only needs, per admission, the sum and number of its
    # rows' known stays; each diagnosis row of the admission repeats them.
    stays = (adm.filter(F.col("hadm_id").isNotNull())
                .select("hadm_id", length_of_stay(parse_extract_time("admittime"),
                                                  parse_extract_time("dischtime")).alias("stay"))
                .groupBy("hadm_id").agg(F.sum("stay").alias("stay_sum"), F.count("stay").alias("stay_n")))
    pairs = stays.join(_codes_per_admission(dx), "hadm_id", "inner")
    return (pairs.groupBy("diagnosis_code")
                 .agg(F.sum(F.col("stay_sum") * F.col("dx_rows")).alias("_total"),
                      F.sum(F.col("stay_n") * F.col("dx_rows")).alias("_n"))
                 .select("diagnosis_code", rounded_mean("_total", "_n").alias("avg_length_of_stay")))


def sort_report(df: DataFrame, metric: str, keys) -> DataFrame:
    """Global sort on one metric, highest first (NULL last), ties broken by ``keys``."""
    return df.orderBy(F.col(metric).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])


def first_rows(df: DataFrame, n: int, order_by=None) -> DataFrame:
    """The first ``n`` rows; repeatable only with an explicit ``order_by``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_by(df: DataFrame, n: int, order, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank.

    Runs as a per-partition top-n followed by a merge of at most
    ``n x partitions`` rows (Spark's TakeOrderedAndProject), never a full sort.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def top_diagnoses_by_los(report: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` codes with the longest mean stay, ranked (NULL means last, ties by code)."""
    order = [F.col("avg_length_of_stay").desc_nulls_last(), F.col("diagnosis_code").asc_nulls_last()]
    return top_by(report, n, order).select("rank", "diagnosis_code", "avg_length_of_stay")


def median_los(adm: DataFrame, dx: DataFrame) -> DataFrame:
    """Median calendar-day stay over admission-diagnosis pairs with a valid stay.

    A stay weighs once per diagnosis row of its admission. The median is the
    smallest stay v with at least half of the values <= v, computed exactly
    from a histogram of (stay, weight): stays are whole days, so the
    histogram has one row per distinct stay length.
    """
    pairs = _stay_per_admission_row(adm).filter(F.col("stay") >= 0).join(
        dx.filter(F.col("hadm_id").isNotNull()).groupBy("hadm_id").agg(F.count(F.lit(1)).alias("dx_rows")),
        "hadm_id", "inner")
    hist = (pairs.groupBy("stay")
                 .agg(F.sum(F.col("adm_rows") * F.col("dx_rows")).alias("weight"))
                 .withColumn("_g", F.lit(0)))
    q = weighted_quantiles(hist, ["_g"], "stay", "weight", {"median_los": 0.5})
    base = adm.sparkSession.range(1).select(F.lit(0).alias("_g"))
    return base.join(q, "_g", "left").select(F.col("median_los").cast("int").alias("median_los"))


def weighted_quantiles(hist: DataFrame, group_cols, value_col: str, weight_col: str,
                       quantiles: dict) -> DataFrame:
    """Exact quantiles from a histogram of (group, value, weight).

    For each q the result is the smallest value v whose cumulative weight is
    at least q * total. The window runs over the histogram (one row per
    distinct value of a group), not over the raw rows.
    """
    w = Window.partitionBy(*group_cols).orderBy(value_col)
    wt = Window.partitionBy(*group_cols)
    h = (hist.withColumn("_cum", F.sum(weight_col).over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_tot", F.sum(weight_col).over(wt)))
    aggs = [F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_tot"), F.col(value_col))).alias(name)
            for name, q in quantiles.items()]
    return h.groupBy(*group_cols).agg(F.first("_tot").alias("_total"), *aggs)


def los_quantiles_by_admission_type(adm: DataFrame) -> DataFrame:
    """Quartiles of valid calendar-day stays per stored admission type (copies once)."""
    stays = valid_stays(admission_stays_with_type(adm))
    hist = stays.groupBy("admission_type", "length_of_stay").agg(F.count(F.lit(1)).alias("w"))
    q = weighted_quantiles(hist, ["admission_type"], "length_of_stay", "w",
                           {"p25_los": 0.25, "p50_los": 0.5, "p75_los": 0.75})
    return q.select("admission_type", F.col("_total").cast("bigint").alias("admissions"),
                    *[F.col(c).cast("int").alias(c) for c in ("p25_los", "p50_los", "p75_los")])


def admission_stays_with_type(adm: DataFrame) -> DataFrame:
    """Distinct admission rows with stored type and calendar-day stay."""
    a = distinct_rows(adm.select("row_id", "admittime", "dischtime", "admission_type"))
    return a.withColumn("length_of_stay", length_of_stay(parse_extract_time("admittime"),
                                                         parse_extract_time("dischtime")))


# ---------------------------------------------------------------------------
# ICU stays

def icu_readmissions(adm: DataFrame, icu: DataFrame) -> DataFrame:
    """Patients with more than one ICU stay recorded against their admissions.

    Admissions join ICU stays on equal non-NULL hadm_id; every pair counts
    (a stored copy of an admission counts its stays again). The count per
    admission's subject_id includes the first stay, so it counts all stays.
    """
    a = (adm.filter(F.col("hadm_id").isNotNull())
            .groupBy("hadm_id", "subject_id").agg(F.count(F.lit(1)).alias("adm_rows")))
    s = (icu.filter(F.col("hadm_id").isNotNull())
            .groupBy("hadm_id").agg(F.count("icustay_id").alias("stays")))
    return (a.join(s, "hadm_id", "inner")
             .groupBy("subject_id").agg(F.sum(F.col("adm_rows") * F.col("stays")).alias("num_readmissions"))
             .filter(F.col("num_readmissions") > 1))


def icu_stays_per_admission(adm: DataFrame, icu: DataFrame) -> DataFrame:
    """Number of admissions with exactly k distinct ICU stays, per k."""
    admissions = adm.select("hadm_id").filter(F.col("hadm_id").isNotNull()).distinct()
    stays = (icu.filter(F.col("hadm_id").isNotNull() & F.col("icustay_id").isNotNull())
                .select("hadm_id", "icustay_id").distinct()
                .groupBy("hadm_id").agg(F.count(F.lit(1)).alias("stays")))
    per_adm = admissions.join(stays, "hadm_id", "left").select(
        F.coalesce("stays", F.lit(0)).cast("bigint").alias("stays"))
    return per_adm.groupBy("stays").agg(F.count(F.lit(1)).alias("admissions"))


def icu_los_by_careunit(icu: DataFrame) -> DataFrame:
    """ICU stays and mean stored ICU length of stay per first care unit."""
    return (icu.groupBy("first_careunit")
               .agg(F.count(F.lit(1)).alias("stays"),
                    F.sum(F.col("los").cast("decimal(25,9)")).alias("_total"),
                    F.count("los").alias("_n"))
               .select("first_careunit", "stays",
                       rounded_mean("_total", "_n", scale=9).alias("avg_los_days")))


def careunit_changes(icu: DataFrame) -> DataFrame:
    """ICU stays that ended in another care unit than they began, per pair of units."""
    return (icu.filter(F.col("first_careunit") != F.col("last_careunit"))
               .groupBy("first_careunit", "last_careunit").agg(F.count(F.lit(1)).alias("stays")))


def careunit_occupancy_hourly(icu: DataFrame) -> DataFrame:
    """ICU stays present per first care unit and hour (UTC), for every hour with one.

    A stay is present in hour h when it overlaps [h, h + 1 hour). It counts from its first
    hour until after its last; the changes are summed per unit and hour, and each sum holds
    for all hours up to the next change. Work therefore grows with the number of stays plus
    the covered hours per unit, never with stay length times stays. Stays without both
    times, or ending before they start, are left out.
    """
    micros_per_hour = F.lit(3600 * 1000000)
    first = floor_div(F.unix_micros("intime"), micros_per_hour)
    after = ceil_div(F.unix_micros("outtime"), micros_per_hour)
    changes = F.array(F.struct(first.alias("h"), F.lit(1).alias("d")), F.struct(after.alias("h"), F.lit(-1).alias("d")))
    deltas = (icu.filter(F.col("outtime") > F.col("intime")).select("first_careunit", F.inline(changes))
                 .groupBy("first_careunit", "h").agg(F.sum("d").alias("d")))
    by_hour = Window.partitionBy("first_careunit").orderBy("h")
    held = (deltas.withColumn("stays_present", F.sum("d").over(by_hour)).withColumn("next", F.lead("h").over(by_hour))
                  .filter(F.col("stays_present") > 0))
    return (held.withColumn("h", F.explode(F.sequence("h", F.col("next") - 1)))
                .select("first_careunit", F.timestamp_seconds(F.col("h") * 3600).alias("hour_start"), "stays_present"))


# ---------------------------------------------------------------------------
# Mortality

def mortality_by_cohort(pat: DataFrame, adm: DataFrame) -> DataFrame:
    """In-hospital deaths, admissions and rate per stored gender and birth year.

    Patients join admissions on subject_id and every pair counts; the rate is
    per admission, not per patient.
    """
    p = (pat.select("subject_id", "gender", birth_year(parse_extract_time("dob")).alias("birth_year"))
            .groupBy("subject_id", "gender", "birth_year").agg(F.count(F.lit(1)).alias("pat_rows")))
    a = (adm.groupBy("subject_id")
            .agg(F.count(F.lit(1)).alias("adm_rows"),
                 F.count_if(F.col("hospital_expire_flag") == 1).alias("adm_deaths")))
    j = p.join(a, "subject_id", "inner")
    out = (j.groupBy("gender", "birth_year")
            .agg(F.sum(F.col("pat_rows") * F.col("adm_deaths")).alias("mortality_count"),
                 F.sum(F.col("pat_rows") * F.col("adm_rows")).alias("total_admissions")))
    return out.select("gender", F.col("birth_year").cast("int").alias("birth_year"),
                      "mortality_count", "total_admissions",
                      rounded_percentage("mortality_count", "total_admissions")
                      .alias("mortality_rate_percentage"))


def mortality_by_admission_type(adm: DataFrame) -> DataFrame:
    """Deaths, admissions and rate per stored admission type; copies count once."""
    a = distinct_rows(adm.select("row_id", "admission_type", "hospital_expire_flag"))
    return (a.groupBy("admission_type")
             .agg(F.count(F.lit(1)).alias("admissions"),
                  F.count_if(F.col("hospital_expire_flag") == 1).alias("deaths"))
             .withColumn("mortality_rate_percentage", rounded_percentage("deaths", "admissions")))


def mortality_by_age_band(ages: DataFrame) -> DataFrame:
    """Deaths, admissions and rate per age band (rows of ``age_bands``)."""
    return (ages.groupBy("age_band")
                .agg(F.count(F.lit(1)).alias("admissions"),
                     F.count_if(F.col("hospital_expire_flag") == 1).alias("deaths"))
                .withColumn("mortality_rate_percentage", rounded_percentage("deaths", "admissions")))


def patient_admission_summary(adm: DataFrame) -> DataFrame:
    """Per patient: admissions, first admit, last discharge, total stay days, in-hospital death."""
    rows = distinct_rows(adm.select("row_id", "subject_id", "admittime", "dischtime",
                                    "hospital_expire_flag"))
    rows = rows.withColumns({"admittime": parse_extract_time("admittime"),
                             "dischtime": parse_extract_time("dischtime")})
    rows = rows.withColumn("length_of_stay", length_of_stay("admittime", "dischtime"))
    return (rows.groupBy("subject_id")
                .agg(F.count(F.lit(1)).alias("admissions"),
                     F.min("admittime").alias("first_admittime"),
                     F.max("dischtime").alias("last_dischtime"),
                     F.sum("length_of_stay").cast("bigint").alias("total_los_days"),
                     F.max(F.when(F.col("hospital_expire_flag") == 1, 1).otherwise(0))
                     .cast("int").alias("died_in_hospital")))


# ---------------------------------------------------------------------------
# Age at death

def age_at_death_by_gender(pat: DataFrame) -> DataFrame:
    """Mean age at death (whole days / 365.2425) per stored gender; copies once."""
    p = distinct_rows(pat.select("row_id", "gender", "dob", "dod"))
    p = p.withColumn("days", whole_days_between(parse_extract_time("dob"), parse_extract_time("dod")))
    return (p.filter(F.col("days").isNotNull())
             .groupBy("gender").agg(F.count(F.lit(1)).alias("patients"),
                                    _mean_years(F.sum("days"), F.count(F.lit(1))).alias("average_age")))


def _mean_years(total_days, n):
    """Mean age in 365.2425-day years from an exact sum of whole days.

    Equal to averaging the per-row ages, but computed from integers, so the
    result does not depend on the order in which rows are added.
    """
    return total_days.cast("double") / n / F.lit(DAYS_PER_GREGORIAN_YEAR)


def average_age_at_death(parsed_lines: DataFrame) -> DataFrame:
    """Mean age at death over parsed patient lines; no row when none is kept."""
    days = whole_days_between("dob", "dod")
    return (parsed_lines.agg(_mean_years(F.sum(days), F.count(days)).alias("average_age"))
                        .filter(F.col("average_age").isNotNull()))


def average_age_by_year(parsed_lines: DataFrame) -> DataFrame:
    """Mean of death year minus birth year over parsed patient lines."""
    years = utc_year("dod") - utc_year("dob")
    return (parsed_lines.agg((F.sum(years).cast("double") / F.count(years)).alias("average_age"))
                        .filter(F.col("average_age").isNotNull()))


# ---------------------------------------------------------------------------
# Diagnosis codes

def clean_codes(dx: DataFrame) -> DataFrame:
    """Distinct diagnosis rows with codes trimmed; NULL or empty codes left out."""
    d = (dx.select("row_id", "subject_id", "hadm_id", trimmed_code("icd9_code").alias("icd9_code"))
           .filter(F.col("icd9_code").isNotNull()))
    return distinct_rows(d)


def diagnosis_code_frequency(dx: DataFrame) -> DataFrame:
    """Rows, distinct admissions and distinct patients per trimmed code; stored copies count once."""
    codes = (dx.select("row_id", "hadm_id", "subject_id", trimmed_code("icd9_code").alias("icd9_code"))
               .filter(F.col("icd9_code").isNotNull()))
    return codes.groupBy("icd9_code").agg(F.count_distinct("row_id").alias("diagnosis_rows"),
                                          F.count_distinct("hadm_id").alias("admissions"),
                                          F.count_distinct("subject_id").alias("patients"))


def approx_patients_per_code(dx: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct patients per trimmed code from one mergeable sketch per code.

    An HLL sketch (DataSketches) is built per code with map-side merging, so a
    single aggregation pass covers the table. Small counts are kept as exact
    coupon lists inside the sketch.
    """
    d = (dx.select("subject_id", trimmed_code("icd9_code").alias("icd9_code"))
           .filter(F.col("icd9_code").isNotNull()))
    return (d.groupBy("icd9_code")
             .agg(F.hll_sketch_estimate(F.hll_sketch_agg("subject_id", lg_config_k))
                  .cast("bigint").alias("patients_estimate")))


def smallest_rows(df: DataFrame, col: str, n: int, buckets: int = 4096) -> DataFrame:
    """The ``n`` rows with the smallest integer ``col`` (NULLs last), without a single-task top-n.

    ``orderBy(col).limit(n)`` funnels up to n rows through one task. Here the
    cut-off value is found instead with a few histogram passes (each an
    aggregation into at most ``buckets`` rows, narrowing the range by that
    factor), and the rows below it are selected by a plain filter that runs
    in parallel. Rows equal to the cut-off fill the remainder.
    """
    stats = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("known"),
                   F.count(F.lit(1)).alias("total")).first()
    if n <= 0:
        return df.limit(0)
    if stats["known"] <= n:
        rest = n - stats["known"]
        known = df.filter(F.col(col).isNotNull())
        return known if rest == 0 else known.unionByName(df.filter(F.col(col).isNull()).limit(rest))
    lo, hi, below = int(stats["lo"]), int(stats["hi"]), 0
    while lo < hi:
        width = -(-(hi - lo + 1) // buckets)
        part = df.filter(F.col(col).between(lo, hi))
        hist = (part.groupBy(floor_div(F.col(col) - F.lit(lo), F.lit(width)).alias("b"))
                    .agg(F.count(F.lit(1)).alias("n")).collect())
        for row in sorted(hist, key=lambda r: r["b"]):
            if below + row["n"] >= n:
                lo, hi = lo + int(row["b"]) * width, min(hi, lo + (int(row["b"]) + 1) * width - 1)
                break
            below += row["n"]
    need = n - below
    return df.filter(F.col(col) < lo).unionByName(df.filter(F.col(col) == lo).limit(need))


def careunit_transfer_flow(icu: DataFrame) -> DataFrame:
    """ICU stays that moved to another care unit, per day (UTC) and pair of units.

    The day is that of ``outtime``, the first recorded time at which a stay is known to be
    in its last unit; moves without it have no day.
    """
    day = F.date_from_unix_date(floor_div(F.unix_seconds("outtime"), F.lit(86400).cast("bigint")).cast("int"))
    return (icu.filter(F.col("first_careunit") != F.col("last_careunit"))
               .groupBy(day.alias("flow_date"), F.col("first_careunit").alias("from_careunit"),
                        F.col("last_careunit").alias("to_careunit"))
               .agg(F.count(F.lit(1)).alias("stays")))
