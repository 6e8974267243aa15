"""Run one job from the command line.

    python -m streamlens plans.incidents:top_offense_categories /data/tables --show 5
    python -m streamlens plans.words:rolling_top_words /data/tables --out /data/reports/trending

JOB is ``module:function`` inside the package; the function takes
``(spark, base_dir)``. Results are shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="streamlens")
    parser.add_argument("job", help="module:function, e.g. plans.incidents:top_offense_categories")
    parser.add_argument("base_dir", help="folder holding the <name>.parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default from spark-submit")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"streamlens.{module_name}"), func_name)

    from streamlens.session import build_session
    spark = build_session(app_name=f"streamlens {args.job}", master=args.master)
    result = job(spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
