"""Ready-to-run jobs: each takes ``(spark, folder)`` and returns a DataFrame.

* ``admissions``  - cohorts, stays, quantiles, mortality, ages, per-patient summaries
* ``diagnoses``   - stay per code, top codes, code frequencies, code pairs, orphans
* ``icu``         - repeat ICU stays, stays per admission, ICU stay length, unit changes, occupancy
* ``vitals``      - alerts, alert points and rates, stay summaries, episodes, validation reports
* ``readmission`` - labels, rates, training rows, splits, category indexes, model, AUC
* ``warehouse``   - stored reports, typed tables, bucketed copies, upserts, de-duplicated events
* ``extracts``    - patient-line ages, note word counts
* ``ingest``      - CSV type guessing, folder ingestion, schemas, service transfers
* ``streams``     - streaming jobs over the vital-sign message table
* ``trends``      - trend anomalies, forecasts and streamed risk levels
"""
