"""Command line: list the ready-made jobs or run one and save its result.

    placestats list
    placestats run popular_localities_report /data/tables /out/report_a
    placestats reports /in/places /in/photos /out/reports
    placestats stage counts /saved/join /out/counts
    placestats run locality_visitors_report /data/tables /out/b --format tsv --master local[8]

A stage is one step of the popular localities report, run on text that earlier
steps saved (see ``placestats.plans.stages``).  A run reads the tables from the given folder and writes the job's result to
the output path as Parquet (default) or tab-separated text.  Cluster settings
(``spark.sql.shuffle.partitions``, ``spark.checkpoint.dir``, ...) come from
``--conf key=value`` or the usual ``spark-submit`` configuration.
"""

from __future__ import annotations

import argparse

from placestats.plans.catalog import JOBS
from placestats.plans.reports import report_text, reports_from_text
from placestats.plans.stages import STAGES
from placestats.session import build_session
from placestats.sources.sinks import write_tsv


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="placestats")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job and save its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables", help="folder holding photos.parquet, places.parquet, ...")
    run.add_argument("output", help="where to write the result (must not exist)")
    run.add_argument("--format", choices=["parquet", "tsv"], default="parquet")
    run.add_argument("--master", default=None)
    run.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    both = sub.add_parser("reports", help="write both reports from delivered text files")
    both.add_argument("places", help="folder of tab-separated place files")
    both.add_argument("photos", help="folder of tab-separated photo files")
    both.add_argument("output", help="folder for popular_localities and locality_visitors")
    both.add_argument("--master", default=None)
    both.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    stage = sub.add_parser("stage", help="run one stage of the popular localities report on saved text")
    stage.add_argument("stage", choices=list(STAGES))
    stage.add_argument("folders", nargs="+", metavar="FOLDER", help="; ".join(
        f"{name}: {' '.join(inputs)} OUTPUT" for name, (inputs, _) in STAGES.items()))
    stage.add_argument("--master", default=None)
    stage.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    if args.command == "stage" and len(args.folders) != len(STAGES[args.stage][0]) + 1:
        parser.error(f"{args.stage} takes the folders {' '.join(STAGES[args.stage][0])} OUTPUT")

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, conf=conf)
    if args.command == "reports":
        reports_from_text(spark, args.places, args.photos, args.output)
        return
    if args.command == "stage":
        STAGES[args.stage][1](spark, *args.folders)
        return
    result = JOBS[args.job](spark, args.tables)
    if args.format == "tsv":
        write_tsv(result, args.output, report_text(result))
    else:
        result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
