"""Run a named job over a folder of logs and write its result.

    python -m eventide order_timeouts /data/logs /data/out/order_timeouts
    python -m eventide --list
"""

from __future__ import annotations

import argparse
import sys

from eventide.registry import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base", nargs="?", help="folder holding <log>.parquet files")
    parser.add_argument("out", nargs="?", help="output folder (parquet); omitted: print a preview")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json, ...)")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.base:
        parser.error("give a known job name and the folder of logs")
    from eventide.session import build_session

    spark = build_session()
    result = registry[args.job](spark, args.base)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
