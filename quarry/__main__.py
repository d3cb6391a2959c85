"""Run one job of :mod:`quarry.plans` on a folder of tables and store its result as Parquet.

    python -m quarry measurements.change_from_baseline /data/tables /data/out/changes
    python -m quarry words.word_count_ranked /data/tables /data/out/words --master local[8]

The job is named ``<module>.<function>`` within ``quarry.plans``. The output
folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from quarry.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in quarry.plans, e.g. orders.status_counts")
    parser.add_argument("base_dir", help="folder holding <table>.parquet for each table the job reads")
    parser.add_argument("out", help="new folder for the result")
    parser.add_argument("--master", default=None, help="Spark master; omit to use the cluster's default")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(".")
    module = importlib.import_module(f"quarry.plans.{module_name}")
    job = getattr(module, function_name)
    spark = build_session(args.master, app_name=f"quarry {args.job}")
    job(spark, args.base_dir).write.mode("errorifexists").parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
