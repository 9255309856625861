"""clinspark: clinical analytics on Spark.

Hospital and intensive-care records (patients, admissions, diagnoses, ICU
stays, charted vitals and vital-sign messages) are processed with Spark's
DataFrame, SQL, MLlib and Structured Streaming APIs.

Layout:

* ``functions``  - Column expressions: time parsing, ages, rounding, tokens.
* ``sources``    - table readers, fixed schemas, warehouse and versioned tables.
* ``operators``  - DataFrame-to-DataFrame building blocks (cohorts, joins,
  reports, readmission labels, vitals, model, ingest, text).
* ``streaming``  - message encoding/decoding and streaming jobs.
* ``plans``      - ready-to-run jobs taking ``(spark, folder)`` that read the
  Parquet tables in ``folder`` and return a DataFrame.
"""

__version__ = "0.1.0"
