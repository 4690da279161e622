"""Run one named job over a folder of extracts.

    python -m tessera <job> <folder> [--out PATH] [--show N] [--master URL]

Jobs are the public functions of :mod:`tessera.jobs` that take ``(spark, folder)``.
Without ``--out`` the first rows are printed; with it the result is written as parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from tessera import jobs
from tessera.session import build_session


def available_jobs() -> dict:
    out = {}
    for name, fn in vars(jobs).items():
        if (name.startswith("_") or not inspect.isfunction(fn)
                or fn.__module__ != jobs.__name__):
            continue
        params = inspect.signature(fn).parameters
        required = [p for p, v in params.items() if v.default is inspect.Parameter.empty]
        returns = fn.__annotations__.get("return")
        if required == ["spark", "folder"] and returns in ("DataFrame", DataFrame):
            out[name] = fn
    return out


def main() -> None:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(found))
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args()
    spark = build_session(f"tessera-{args.job}", master=args.master)
    result = found[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
