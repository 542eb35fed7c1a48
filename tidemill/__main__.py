"""Run a job from the command line and write its result.

    python -m tidemill list
    python -m tidemill run cdc_daily_yield --tables /data/tables --out /data/out/yield_sum
    python -m tidemill run word_count --tables /data/tables --out /tmp/wc --format csv

Jobs are the public functions of ``tidemill.plans`` modules that take
``(spark, folder)``; the result is written with ``DataFrame.write`` in the given
format (``parquet`` by default) and the given save mode.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["cdc_yield", "staff", "words", "orders", "production", "sensors", "topics",
                "outputs"]


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"tidemill.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if names[:2] == ["spark", "folder"] and not extra_required:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemill")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="errorifexists")
    run.add_argument("--master", default=None)
    run.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return
    from tidemill.session import build_session
    spark = build_session(master=args.master,
                          extra_conf={"spark.ui.enabled": "true" if args.ui else "false"})
    df = available[args.job](spark, args.tables)
    df.write.mode(args.mode).format(args.format).save(args.out)


if __name__ == "__main__":
    main()
