"""Run one job from the command line.

    python -m pagewright plans.ledger:health_summary /data/stores --show
    python -m pagewright plans.current:current_view /data/stores --out /data/current

The job is named as ``<module under pagewright>:<function>``; every job takes
a session and the folder holding the stores. ``--out`` writes the result as
Parquet to a new folder (it must not exist); ``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import importlib

from pagewright.session import get_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the named job and show or write its result."""
    parser = argparse.ArgumentParser(prog="pagewright", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module:function, e.g. plans.ledger:health_summary")
    parser.add_argument("stores", help="folder holding the <name>.parquet stores")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, nargs="?", const=20, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"pagewright.{module_name}"), func_name)
    spark = get_session(args.master)
    result = job(spark, args.stores)
    if args.out:
        result.write.parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
