"""Outcomes of admissions that allow for other illnesses, deaths and the end of the records."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from clinspark.functions.times import age_at_admission, parse_extract_time
from clinspark.operators.cohorts import distinct_rows
from clinspark.operators.readmission import next_admission


@dataclass(frozen=True)
class Illness:
    """A group of diagnosis codes of the Charlson index: its weight, and what its codes begin with.

    ``a-b`` stands for all beginnings of that length from a to b. The group doesn't count beside ``worse``.
    """

    name: str
    weight: int
    codes: str
    worse: str | None = None


# The groups, weights and ICD-9 codes of the Charlson comorbidity index.
CHARLSON = (
    Illness("myocardial_infarction", 1, "410 412"),
    Illness("heart_failure", 1, "428"),
    Illness("vascular_disease", 1, "441 4439 7854 V434"),
    Illness("stroke", 1, "430-438"),
    Illness("dementia", 1, "290"),
    Illness("lung_disease", 1, "490-505 5064"),
    Illness("rheumatic_disease", 1, "7100 7101 7104 7140-7142 71481 725"),
    Illness("ulcer", 1, "531-534"),
    Illness("mild_liver_disease", 1, "5712 5714-5716", worse="severe_liver_disease"),
    Illness("diabetes", 1, "2500-2503 2507", worse="complicated_diabetes"),
    Illness("complicated_diabetes", 2, "2504-2506"),
    Illness("paralysis", 2, "342 3441"),
    Illness("kidney_disease", 2, "582 5830-5837 585 586 588"),
    Illness("cancer", 2, "140-172 174-195 200-208", worse="metastases"),
    Illness("severe_liver_disease", 3, "4560-4562 5722-5728"),
    Illness("metastases", 6, "196-199"),
    Illness("hiv", 6, "042-044"),
)


def _begins_with(code: Column, codes: str) -> Column:
    ends = [(part.split("-")[0], part.split("-")[-1]) for part in codes.split()]
    return reduce(Column.__or__, [F.left(code, F.lit(len(first))).between(first, last) for first, last in ends])


def charlson_index(dx: DataFrame) -> DataFrame:
    """``hadm_id``, ``conditions`` (groups of other illnesses) and ``charlson_index`` (their weights) of every admission with diagnoses.

    Copies of a row and repeated codes count once; blanks around a code and its letter case don't matter.
    """
    code = F.upper(F.trim("icd9_code"))
    found = dx.groupBy("hadm_id").agg(*[F.coalesce(F.bool_or(_begins_with(code, g.codes)), F.lit(False)).alias(g.name) for g in CHARLSON])
    counted = {g: F.col(g.name) & ~F.col(g.worse) if g.worse else F.col(g.name) for g in CHARLSON}
    total = lambda weight: reduce(Column.__add__, [F.when(counts, weight(g)).otherwise(0) for g, counts in counted.items()]).cast("int")
    return found.select("hadm_id", total(lambda g: 1).alias("conditions"), total(lambda g: g.weight).alias("charlson_index"))


def adjusted_mortality(adm: DataFrame, pat: DataFrame, icu: DataFrame, dx: DataFrame) -> DataFrame:
    """Hospital deaths per first care unit against those expected from its patients' age, admission type and other illnesses.

    An admission is expected to end in death as often as all admissions alike in those three do. Admissions are
    first counted per unit and kind, so that the comparison only sees that small table.
    """
    unit = icu.where("hadm_id IS NOT NULL").groupBy("hadm_id").agg(F.min_by("first_careunit", F.struct("intime", "row_id")).alias("careunit"))
    born = pat.groupBy("subject_id").agg(F.min(parse_extract_time("dob")).alias("dob"))
    stays = (distinct_rows(adm.select("row_id", "subject_id", "hadm_id", "admission_type", "hospital_expire_flag", parse_extract_time("admittime").alias("admittime")))
             .join(unit, "hadm_id").join(born, "subject_id", "left").join(charlson_index(dx), "hadm_id", "left"))
    index = F.coalesce("charlson_index", F.lit(0))
    kind = {"age_band": 10 * F.floor(age_at_admission("dob", "admittime") / 10), "admission_type": F.col("admission_type"),
            "illness_band": F.when(index >= 3, 3).when(index >= 1, 1).otherwise(0)}
    counts = stays.groupBy("careunit", *[value.alias(name) for name, value in kind.items()]).agg(
        F.count("*").alias("admissions"), F.count_if(F.col("hospital_expire_flag") == 1).alias("deaths"))
    alike = Window.partitionBy(*kind)
    share = F.sum("deaths").over(alike) / F.sum("admissions").over(alike)
    return (counts.withColumn("expected", F.col("admissions") * share).groupBy("careunit")
            .agg(F.sum("admissions").alias("admissions"), F.sum("deaths").alias("observed_deaths"), F.sum("expected").alias("expected_deaths"))
            .withColumn("mortality_ratio", F.when(F.col("expected_deaths") > 0, F.col("observed_deaths") / F.col("expected_deaths"))))


def readmission_free_curve(adm: DataFrame, pat: DataFrame) -> DataFrame:
    """Share of discharged patients not yet readmitted by each day after discharge, per admission type (Kaplan-Meier).

    Patients who die, or whose records end, before a readmission count as at risk until then. Ends are first
    counted per type and day, so sums over days only see one row a day.
    """
    stays = next_admission(distinct_rows(adm.select("row_id", "subject_id", "hadm_id", "admission_type", "hospital_expire_flag",
                                                    parse_extract_time("admittime").alias("admittime"), parse_extract_time("dischtime").alias("dischtime"))))
    last = adm.agg(F.unix_seconds(F.max(parse_extract_time("admittime")))).first()[0]
    died = pat.groupBy("subject_id").agg(F.min(parse_extract_time("dod")).alias("dod"))
    back, left = F.unix_seconds("next_admission_time"), F.unix_seconds("dischtime")
    followed = (stays.where(left.isNotNull() & ~F.coalesce(F.col("hospital_expire_flag") == 1, F.lit(False)) & (back.isNull() | (back >= left)))
                .join(died, "subject_id", "left"))
    end = F.coalesce(back, F.greatest(left, F.least(F.unix_seconds("dod"), F.lit(last).cast("bigint"))))
    ends = (followed.groupBy("admission_type", F.floor((end - left) / 86400).cast("int").alias("day"))
            .agg(F.count(back).alias("readmitted"), F.count_if(back.isNull()).alias("censored")))
    of_type = Window.partitionBy("admission_type").orderBy("day")
    later = of_type.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (ends.withColumn("at_risk", F.sum(F.col("readmitted") + F.col("censored")).over(later))
            .withColumn("readmission_free", F.product(1 - F.col("readmitted") / F.col("at_risk")).over(of_type))
            .select("admission_type", "day", "at_risk", "readmitted", "censored", "readmission_free"))
