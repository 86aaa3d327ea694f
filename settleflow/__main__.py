"""Command line: ``python -m settleflow list`` or ``python -m settleflow run JOB TABLES_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect

from settleflow.plans.registry import JOBS
from settleflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="settleflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of source tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--rules", choices=["as_written", "corrected"], help="payout or matching rules")
    run.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    run.add_argument("--output", help="write the result as Parquet here instead of printing rows")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return

    spark = build_session(args.master)
    fn = JOBS[args.job]
    kwargs = {"rules": args.rules} if args.rules and "rules" in inspect.signature(fn).parameters else {}
    df = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
