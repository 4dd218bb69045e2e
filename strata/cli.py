"""Start a refresh job by name.

    python -m strata.cli <job> --landing-root PATH --output-root PATH [--zone ZONE] [--clock ISO-8601]

The landing root holds one folder per feed (``absence_type``, ``absence``,
``harbor_home_orders``, ``ridgeline_sports_orders``, ``polar_trail_orders``,
``store_sales``, ``business_events``, ``customers``).  Tables and restart
positions are written under the output root.  Run it with ``spark-submit`` on a
cluster, or with plain ``python`` for a local session.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging

from pyspark.sql import SparkSession

from strata.plans.refresh import JOBS, RunSettings


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--landing-root", required=True)
    parser.add_argument("--output-root", required=True)
    parser.add_argument("--zone", default="America/Vancouver")
    parser.add_argument("--clock", default=None, help="fixed run clock, e.g. 2026-03-01T12:00:00Z")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    clock = dt.datetime.fromisoformat(args.clock.replace("Z", "+00:00")) if args.clock else None
    spark = (SparkSession.builder.appName(f"strata-{args.job}")
             .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    report = JOBS[args.job](spark, RunSettings(args.landing_root, args.output_root, args.zone, clock))
    print(json.dumps({"job": report.job, "tables": report.tables, "counts": report.counts,
                      "batches": len(report.ingested)}))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
