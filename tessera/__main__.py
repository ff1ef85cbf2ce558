"""Command line for the path-taking jobs.

Run with ``spark-submit`` (ship the package with ``--py-files``) or ``python -m tessera``::

    python -m tessera word-count IN_DIR OUT_DIR
    python -m tessera word-count-by-initial IN_DIR OUT_DIR
    python -m tessera two-leg-totals FLIGHTS_CSV OUT_DIR
    python -m tessera two-leg-mean FLIGHTS_CSV OUT_DIR
    python -m tessera monthly-report FLIGHTS_CSV OUT_DIR
    python -m tessera delay-table-load FLIGHTS_CSV TABLE_DIR
    python -m tessera delay-table-report TABLE_DIR OUT_DIR [--start-year Y] [--end-year Y | --open-end]
    python -m tessera kmeans-members SONGS_CSV OUT_DIR [--seed N]
    python -m tessera kmeans-report SONGS_CSV OUT_DIR [--seed N]
    python -m tessera ingest-flights FLIGHTS_CSV TABLE_DIR
    python -m tessera ingest-songs SONGS_CSV TABLE_DIR
    python -m tessera stream-word-count LANDING_DIR STATE_DIR [--continuous]
    python -m tessera stream-monthly-delay LANDING_DIR STATE_DIR [--continuous]
    python -m tessera stream-two-leg LANDING_DIR STATE_DIR [--continuous]

The stream commands process every file that has landed and stop, unless
``--continuous`` keeps them running; their results are read with
``tessera.streaming.<job>.counts / current / totals``.
"""

from __future__ import annotations

import argparse
import json

from tessera.plans import jobs, kmeans
from tessera.session import build_session
from tessera.streaming import monthly_delay, two_leg, word_count

STREAMS = {"stream-word-count": word_count, "stream-monthly-delay": monthly_delay,
           "stream-two-leg": two_leg}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tessera", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ["word-count", "word-count-by-initial", "two-leg-totals", "two-leg-mean",
                 "monthly-report", "delay-table-load", "ingest-flights", "ingest-songs"]:
        s = sub.add_parser(name)
        s.add_argument("input")
        s.add_argument("output")
    s = sub.add_parser("delay-table-report")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("--start-year", type=int, default=2008)
    s.add_argument("--end-year", type=int, default=2008)
    s.add_argument("--open-end", action="store_true")
    for name in ["kmeans-members", "kmeans-report"]:
        s = sub.add_parser(name)
        s.add_argument("input")
        s.add_argument("output")
        s.add_argument("--seed", type=int, default=42)
    for name in STREAMS:
        s = sub.add_parser(name)
        s.add_argument("input")
        s.add_argument("output")
        s.add_argument("--files-per-batch", type=int, default=1)
        s.add_argument("--continuous", action="store_true")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"tessera {args.command}")
    c, i, o = args.command, args.input, args.output
    if c == "word-count":
        jobs.word_count_job(spark, i, o)
    elif c == "word-count-by-initial":
        jobs.word_count_by_initial_job(spark, i, o)
    elif c == "two-leg-totals":
        jobs.two_leg_delay_totals_job(spark, i, o)
    elif c == "two-leg-mean":
        jobs.two_leg_mean_delay_job(spark, i, o)
    elif c == "monthly-report":
        jobs.airline_monthly_report_job(spark, i, o)
    elif c == "delay-table-load":
        jobs.delay_table_load_job(spark, i, o)
    elif c == "delay-table-report":
        jobs.delay_table_report_job(spark, i, o, args.start_year, None if args.open_end else args.end_year)
    elif c == "kmeans-members":
        kmeans.members_job(spark, i, o, seed=args.seed)
    elif c == "kmeans-report":
        summary, total = kmeans.report_job(spark, i, o, seed=args.seed)
        for row in summary.collect():
            print(json.dumps(row.asDict()))
        print(json.dumps({"total_spread": total}))
    elif c == "ingest-flights":
        print(json.dumps({"records_failed": jobs.ingest_flights_job(spark, i, o)}))
    elif c == "ingest-songs":
        print(json.dumps({"records_failed": jobs.ingest_songs_job(spark, i, o)}))
    elif c in STREAMS:
        query = STREAMS[c].start(spark, i, o, files_per_batch=args.files_per_batch,
                                 continuous=args.continuous)
        if args.continuous:
            query.awaitTermination()
    spark.stop()


if __name__ == "__main__":
    main()
