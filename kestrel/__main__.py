"""Run one job from the command line and store its result.

    python -m kestrel <area>.<job> <tables folder> <output folder> [--master local[*]]

for example ``python -m kestrel foods.similar_foods /data/tables /data/out/similar``.
The result is written as parquet to the output folder, which must not exist.
"""

from __future__ import annotations

import argparse
import importlib

from kestrel.session import build_session

AREAS = ["audio", "foods", "images", "media_posts", "posts", "sensors", "streams", "text"]


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="kestrel", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="area.job, e.g. foods.similar_foods")
    parser.add_argument("root", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    area, _, name = args.job.partition(".")
    if area not in AREAS or not name:
        parser.error(f"job must be one of {AREAS} followed by a job name")
    job = getattr(importlib.import_module(f"kestrel.plans.{area}"), name)
    spark = build_session(args.master)
    job(spark, args.root).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
