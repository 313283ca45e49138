"""Run one lake job and write its result as Parquet.

    python -m tripgrid <module>.<job> <lake root> <output folder> [--master local[*]]

``<module>.<job>`` names a function in ``tripgrid.plans`` that takes a session and a
lake root, for example ``bookings.top_hotels`` or ``weather.long_stay_weather``.
"""

from __future__ import annotations

import argparse
import importlib

from tripgrid.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tripgrid", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job in tripgrid.plans, as <module>.<function>")
    parser.add_argument("lake", help="lake root holding one Parquet dataset per table")
    parser.add_argument("out", help="output folder for the result (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tripgrid.plans.{module_name}"), func_name)
    spark = build_session(args.master, shuffle_partitions=None)
    job(spark, args.lake).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
