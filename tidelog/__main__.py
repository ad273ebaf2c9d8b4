"""Run one job over a folder of tables and write its result.

    python -m tidelog list
    python -m tidelog run <job> <tables folder> <output folder> [--format parquet] [--master local[8]]
"""

from __future__ import annotations

import argparse
import sys

from tidelog.jobs import catalogue


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="tidelog", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    r = sub.add_parser("run", help="run a job and write its result")
    r.add_argument("job")
    r.add_argument("tables", help="folder holding <table>.parquet")
    r.add_argument("output", help="folder to write the result to")
    r.add_argument("--format", default="parquet")
    r.add_argument("--mode", default="errorifexists")
    r.add_argument("--master", default=None)
    a = p.parse_args(argv)
    jobs = catalogue()
    if a.cmd == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if a.job not in jobs:
        print(f"unknown job {a.job!r}; see 'python -m tidelog list'", file=sys.stderr)
        return 2
    from tidelog.session import build_session
    spark = build_session(a.master, app_name=f"tidelog-{a.job}")
    jobs[a.job](spark, a.tables).write.format(a.format).mode(a.mode).save(a.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
