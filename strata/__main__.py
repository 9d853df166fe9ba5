"""Command line: run one job over a folder of feeds and print or save its result.

    python -m strata warehouse_refresh /data/crm_erp
    python -m strata revenue_by_category /data/crm_erp --show 20
    python -m strata silver_audit /data/crm_erp --output /data/reports/silver_audit

The session comes from ``spark-submit`` (or a local one when run directly);
``--conf key=value`` adds settings such as ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from strata import jobs
from strata.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        sig = inspect.signature(fn)
        if (fn.__module__ == jobs.__name__ and not name.startswith("_")
                and list(sig.parameters) == ["spark", "source_dir"]
                and sig.return_annotation in ("DataFrame", DataFrame)):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding <feed>.parquet for each feed")
    parser.add_argument("--show", type=int, default=50, help="rows to print (default 50)")
    parser.add_argument("--output", help="write the result as Parquet to this folder instead")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, f"strata-{args.job}", extra)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
