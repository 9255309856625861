"""The model of readmissions at discharge finds what is planted, and uses nothing later."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinspark.operators import discharge_model
from clinspark.operators.model import roc_auc
from clinspark.plans.readmission import discharge_model_from_files
from clinspark.sources.schemas import declared_schema_of


def _write(path, name, rows):
    """A delivered file; fields that a row leaves out are empty."""
    path.mkdir()
    columns = declared_schema_of(name).names
    with open(path / f"{name.upper()}.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, columns, restval="")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


@pytest.mark.parametrize("sign", ["lab", "transfer"])
def test_planted_signs_are_found_in_files(spark, tmp_path, sign):
    # Made-up patients with one admission, half of them back ten days after discharge.
    adm, labs, moves = [], [], []
    at = lambda day: f"1/{day}/2105 10:00"
    for patient in range(1200):
        back = patient % 2
        for visit in range(1 + back):
            key = 10 * patient + visit
            adm.append(dict(row_id=key, subject_id=patient, hadm_id=key, admittime=at(1 + 12 * visit), dischtime=at(3 + 12 * visit),
                            admission_type="URGENT" if patient % 3 else "", diagnosis='two\nlines, "quoted"'))
            signed = back and not visit
            labs.append(dict(row_id=key, subject_id=patient, hadm_id=key, itemid=1, charttime="2105-01-02 10:00:00" if not visit else "2105-01-14 10:00:00",
                             flag="abnormal" if signed and sign == "lab" else ""))
            # A result after the discharge must not count.
            labs.append(dict(row_id=key + 10**6, subject_id=patient, hadm_id=key, itemid=1, charttime="2105-03-01 10:00:00", flag="abnormal"))
            moves.append(dict(row_id=key, hadm_id=key, eventtype="transfer" if signed and sign == "transfer" else "admit",
                              intime="2105-01-02 09:00:00"))
    folders = {name: _write(tmp_path / name, name, rows + rows[:5]) for name, rows in (("admissions", adm), ("labevents", labs), ("transfers", moves))}
    scored = discharge_model_from_files(spark, folders)
    assert roc_auc(scored).first()["auc"] > 0.9
    subjects = scored.select("subject_id").distinct().count()
    assert 0.16 < subjects / 1200 < 0.24 and scored.count() == scored.select("row_id").distinct().count()
    assert scored.where("prediction != CAST(probability > 0.5 AS double) OR probability NOT BETWEEN 0 AND 1").isEmpty()


def test_features_bear_missing_values(spark):
    time = dt.datetime(2105, 1, 1)
    adm = spark.createDataFrame([(1, 1, 1, None, None, None), (2, 1, None, time, None, "x"), (3, None, 3, time, time, "URGENT"), (None, 4, 4, time, time, "URGENT")],
                                "row_id long, subject_id long, hadm_id long, admittime timestamp, dischtime timestamp, admission_type string")
    none = spark.createDataFrame([], declared_schema_of("labevents")), spark.createDataFrame([], declared_schema_of("transfers"))
    rows = discharge_model.discharge_features(adm, none[1], none[0])
    assert sorted(r["row_id"] for r in rows.collect()) == [1, 2]
    assert rows.where(" OR ".join(f"{name} IS NULL" for name in [*discharge_model.FEATURES, discharge_model.LABEL])).isEmpty()
    scored = discharge_model.predict_at_discharge(discharge_model.fit_discharge_model(rows), rows)
    assert [r[0] for r in scored.select(F.sum("prediction")).collect()] == [0.0]
