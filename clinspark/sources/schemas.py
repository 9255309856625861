"""Fixed schemas of the intensive-care tables.

Extract files are comma-separated text with a header. Each table is declared
with a fixed schema; values bind to columns by position and an unparsable
cell reads as NULL. Identifiers are 64-bit integers. Times of patients and
admissions are declared as strings because their extracts write them in several
forms; the typed views in ``clinspark.operators.cohorts`` parse them.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Column declarations per table, in file order.
TABLE_DDL = {
    "d_cpt": "row_id bigint, category int, sectionrange string, sectionheader string, "
             "subsectionrange string, subsectionheader string, codesuffix string, "
             "mincodeinsubsection int, maxcodeinsubsection int",
    "d_items": "row_id bigint, itemid int, label string, abbreviation string, dbsource string, "
               "linksto string, category string, unitname string, param_type string, conceptid int",
    "cptevents": "row_id bigint, subject_id bigint, hadm_id bigint, costcenter string, "
                 "chartdate timestamp, cpt_cd string, cpt_number int, cpt_suffix string, "
                 "ticket_id_seq int, sectionheader string, subsectionheader string, description string",
    "drgcodes": "row_id bigint, subject_id bigint, hadm_id bigint, drg_type string, drg_code string, "
                "description string, drg_severity smallint, drg_mortality smallint",
    "transfers": "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, dbsource string, "
                 "eventtype string, prev_careunit string, curr_careunit string, prev_wardid int, "
                 "curr_wardid int, intime timestamp, outtime timestamp, los double",
    "services": "row_id bigint, subject_id bigint, hadm_id bigint, transfertime timestamp, "
                "prev_service string, curr_service string",
    "outputevents": "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, "
                    "charttime timestamp, itemid int, value double, valueuom string, storetime timestamp, "
                    "cgid int, stopped string, newbottle string, iserror string",
    "labevents": "row_id bigint, subject_id bigint, hadm_id bigint, itemid int, charttime timestamp, "
                 "value string, valuenum double, valueuom string, flag string",
    "chartevents": "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, itemid int, "
                   "charttime timestamp, storetime timestamp, cgid int, value string, valuenum double, "
                   "valueuom string, warning int, error int, resultstatus string, stopped string",
    "patients": "row_id bigint, subject_id bigint, gender string, dob string, dod string, "
                "dod_hosp string, dod_ssn string, expire_flag int",
    "icustays": "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, dbsource string, "
                "first_careunit string, last_careunit string, first_wardid int, last_wardid int, "
                "intime timestamp, outtime timestamp, los double",
    "callout": "row_id bigint, subject_id bigint, hadm_id bigint, submit_wardid int, "
               "submit_careunit string, curr_wardid int, curr_careunit string, callout_wardid int, "
               "callout_service string, request_tele int, request_resp int, request_cdiff int, "
               "request_mrsa int, request_vre int, callout_status string, callout_outcome string, "
               "discharge_wardid int, acknowledge_status string, createtime timestamp, updatetime timestamp, "
               "acknowledgetime timestamp, outcometime timestamp, firstreservationtime timestamp, "
               "currentreservationtime timestamp",
    "admissions": "row_id bigint, subject_id bigint, hadm_id bigint, admittime string, dischtime string, "
                  "deathtime string, admission_type string, admission_location string, "
                  "discharge_location string, insurance string, language string, religion string, "
                  "marital_status string, ethnicity string, edregtime string, edouttime string, "
                  "diagnosis string, hospital_expire_flag int, has_chartevents_data int",
    "diagnoses_icd": "row_id bigint, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string",
}

# Typed forms of the two extract tables whose times are text in the files.
TYPED_DDL = {
    "admissions": "row_id bigint, subject_id bigint, hadm_id bigint, admittime timestamp, "
                  "dischtime timestamp, deathtime timestamp, admission_type string, "
                  "admission_location string, discharge_location string, insurance string, "
                  "language string, religion string, marital_status string, ethnicity string, "
                  "edregtime timestamp, edouttime timestamp, diagnosis string, "
                  "hospital_expire_flag int, has_chartevents_data int",
    "patients": "row_id bigint, subject_id bigint, gender string, dob timestamp, dod timestamp, "
                "dod_hosp timestamp, dod_ssn timestamp, expire_flag int",
}

# Text time columns of the extracts.
TEXT_TIME_COLUMNS = {
    "patients": ["dob", "dod", "dod_hosp", "dod_ssn"],
    "admissions": ["admittime", "dischtime", "deathtime", "edregtime", "edouttime"],
}


def schema_of(name: str) -> StructType:
    """The fixed schema of a table."""
    return StructType.fromDDL(TABLE_DDL[name])


def typed_schema_of(name: str) -> StructType:
    """The typed schema of an extract table whose times are text in the files."""
    return StructType.fromDDL(TYPED_DDL[name])


def declared_schema_of(name: str) -> StructType:
    """The schema of a table with all its times as timestamps."""
    return StructType.fromDDL(TYPED_DDL.get(name) or TABLE_DDL[name])
