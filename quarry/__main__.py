"""Run one job from the command line.

    python -m quarry logs.weblog_top_pages /data/tables --show 10
    python -m quarry text.word_count /data/tables --out /data/out/word_count
    python -m quarry streaming.weblog_page_views_stream /data/tables --run-dir /shared/runs/views

The job is ``<module>.<function>`` under ``quarry.jobs`` (or ``streaming.<function>``
for ``quarry.streaming.jobs``); it is called with the session and the tables folder.
"""

from __future__ import annotations

import argparse
import importlib

from quarry.session import build_session


def resolve(name: str):
    module, _, func = name.rpartition(".")
    if module == "streaming":
        mod = importlib.import_module("quarry.streaming.jobs")
    elif module == "plans":
        mod = importlib.import_module("quarry.plans.reports")
    else:
        mod = importlib.import_module(f"quarry.jobs.{module}")
    return getattr(mod, func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module.function, e.g. logs.weblog_top_pages")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--run-dir", default=None, help="folder for the job's state and outputs")
    parser.add_argument("--out", default=None, help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    job = resolve(args.job)
    kwargs = {"run_dir": args.run_dir} if args.run_dir else {}
    result = job(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
