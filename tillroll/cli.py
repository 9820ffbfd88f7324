"""Command-line runs of the fixed reports over text files.

    python -m tillroll.cli stores K START END SALES_PATH OUT_DIR
    python -m tillroll.cli items K START END SALES_PATH OUT_DIR
    python -m tillroll.cli days K START END SALES_PATH OUT_DIR
    python -m tillroll.cli floor_space K START END SALES_PATH STORE_PATH OUT_DIR
    python -m tillroll.cli all K START END SALES_PATH STORE_PATH OUT_DIR
    python -m tillroll.cli periods START END SALES_PATH OUT_DIR

On a cluster: spark-submit --py-files tillroll.zip tillroll/cli.py stores ...
Dates are Julian day numbers, both ends inclusive.  OUT_DIR must not exist.
`all` runs the first four from one read, with keys as written.  --strict stops on a
number that strict parsing cannot read; `periods` takes no such check.  Exit status:
0 done, 1 the run failed, 2 bad arguments.
"""

from __future__ import annotations

import argparse
import sys

from tillroll.plans import line_reports as L
from tillroll.plans import text_key_reports

MEASURES = {"stores": L.STORE_NET_PAID, "items": L.ITEM_QUANTITY, "days": L.DAY_NET_PAID_INC_TAX}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tillroll.cli", description="Run a fixed sales report over text files.")
    p.add_argument("--strict", action="store_true", help="stop on numbers strict parsing cannot read")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    sub = p.add_subparsers(dest="report", required=True)
    for name in MEASURES:
        r = sub.add_parser(name)
        r.add_argument("k", type=int)
        r.add_argument("start", type=int)
        r.add_argument("end", type=int)
        r.add_argument("sales_path")
        r.add_argument("out_dir")
    for name in ("floor_space", "all"):
        r = sub.add_parser(name)
        for arg, kind in (("k", int), ("start", int), ("end", int), ("sales_path", str), ("store_path", str),
                          ("out_dir", str)):
            r.add_argument(arg, type=kind)
    r = sub.add_parser("periods")
    for arg, kind in (("start", int), ("end", int), ("sales_path", str), ("out_dir", str)):
        r.add_argument(arg, type=kind)
    return p


def run(args: argparse.Namespace) -> None:
    from tillroll.session import build_session

    spark = build_session(app_name=f"tillroll-{args.report}", master=args.master)
    if args.report in MEASURES:
        L.run_line_report(spark, MEASURES[args.report], args.k, args.start, args.end, args.sales_path,
                          args.out_dir, fail_on_malformed=args.strict)
    elif args.report == "floor_space":
        L.run_floor_space_report(spark, args.k, args.start, args.end, args.sales_path, args.store_path,
                                 args.out_dir, fail_on_malformed=args.strict)
    elif args.report == "all":
        text_key_reports.run_all_reports(spark, args.k, args.start, args.end, args.sales_path, args.store_path,
                                         args.out_dir, strict=args.strict)
    else:
        L.run_daily_totals_by_period(spark, args.start, args.end, args.sales_path, args.out_dir)


def main(argv: list[str] | None = None) -> int:
    try:
        args = parser().parse_args(argv)
        if args.strict and args.report == "periods":
            parser().error("periods has no strict mode")
    except SystemExit as stop:
        return 2 if stop.code else 0
    try:
        run(args)
    except (FileExistsError, L.MalformedLineError) as failure:
        print(f"tillroll: {failure}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
