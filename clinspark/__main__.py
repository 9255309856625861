"""Run one job from the command line.

    python -m clinspark diagnoses.los_by_diagnosis /data/icu --output /out/los --format parquet
    python -m clinspark readmission.readmission_labels /data/icu --show 20

The job is ``<module>.<function>`` of ``clinspark.plans``; it reads the
Parquet tables of the given folder. The result is written to ``--output``
(any Spark format) or shown.
"""

from __future__ import annotations

import argparse
import importlib

from clinspark.session import build_session


def main(argv=None) -> None:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="clinspark", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function> in clinspark.plans, e.g. vitals.alert_episodes")
    parser.add_argument("folder", help="folder holding the Parquet tables")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"clinspark.plans.{module_name}"), function_name)
    spark = build_session(args.master, app_name=f"clinspark {args.job}")
    result = job(spark, args.folder)
    if args.output:
        result.write.format(args.format).mode(args.mode).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
