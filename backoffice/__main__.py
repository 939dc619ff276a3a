"""Run one product from the command line.

    python -m backoffice list
    python -m backoffice run ap_checks /data/hr /out/ap_checks [--format parquet] [--master local[8]]
    python -m backoffice run benefits_detail /data/hr /out/detail --as-of now

``run`` reads the source tables from the folder, builds the product and
writes it to the output folder (Parquet by default).  ``--as-of`` sets the run time
of products that depend on it: ``now`` or a date and time such as 2021-06-15T15:04.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from backoffice.plans import (
    audits, benefits, feed, feed_checks, learning, masking, pay_audits, payment_terms, payroll, people, purchase_cycle,
    purchasing, views,
)
from backoffice.session import build_session

MODULES = (purchasing, payment_terms, purchase_cycle, payroll, pay_audits, people, masking, benefits, feed, feed_checks,
           audits, views, learning)


def products() -> dict:
    """Every product job (``run_<name>``) of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = getattr(module, attr)
    return found


def run_time(text: str) -> dt.datetime:
    """The local time now, or a date and time in ISO form."""
    return dt.datetime.now() if text == "now" else dt.datetime.fromisoformat(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="backoffice")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the products")
    run = sub.add_parser("run", help="build one product and write it")
    run.add_argument("product")
    run.add_argument("source_dir")
    run.add_argument("output_dir")
    run.add_argument("--format", default="parquet")
    run.add_argument("--master", default=None)
    run.add_argument("--as-of", type=run_time, default=None)
    args = parser.parse_args(argv)

    jobs = products()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.product not in jobs:
        print(f"unknown product {args.product}; see 'python -m backoffice list'", file=sys.stderr)
        return 2
    job, settings = jobs[args.product], {}
    if args.as_of:
        if "as_of" not in inspect.signature(job).parameters:
            print(f"{args.product} does not depend on the run time", file=sys.stderr)
            return 2
        settings["as_of"] = args.as_of
    spark = build_session(master=args.master)
    job(spark, args.source_dir, **settings).write.mode("overwrite").format(args.format) \
        .save(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
