"""Run one job over a data folder and write its result.

    spark-submit --py-files tallyframe.zip -m tallyframe.cli revenue_by_country /data/warehouse /out/revenue
    python -m tallyframe.cli --list

The result is written as Parquet (``--format text`` writes the ``line``
column of report jobs). The output folder must not exist unless
``--replace`` is given.

Text files, merges and streams:

    python -m tallyframe.cli revenue_by_country /exports/sales.csv /out/report --from-text
    python -m tallyframe.cli column_min_max_double /exports/matrix /out/report --from-text --strict
    python -m tallyframe.cli project_fields /exports/calls.csv /out/calls --fields month=3:string,duration=5:int
    python -m tallyframe.cli land_text_files /exports/sales /data/warehouse/sales_landing.parquet
    python -m tallyframe.cli load_incident_files /downloads/incidents /tables/incidents
    python -m tallyframe.cli write_sales_file /data/warehouse /exports/sales.csv
    python -m tallyframe.cli merge_into_table /data/warehouse /tables/sales
    python -m tallyframe.cli merge_months /data/warehouse /tables/sales
    python -m tallyframe.cli stream_revenue_by_country /landing /out/revenue --checkpoint /checkpoints/revenue

A stream processes the files that are there and stops, or with
``--continuous`` waits for more.
"""

from __future__ import annotations

import argparse
import re
import sys

from pyspark.sql import SparkSession

from tallyframe.functions.parsing import project_fields
from tallyframe.plans import (
    campaign,
    campaign_effects,
    campaign_models,
    conformed_sales,
    current_sales,
    demand_forecast,
    incident_topics,
    incidents,
    landed_sales,
    landing_table,
    merged_table,
    numeric,
    price_confidence,
    price_reports,
    sales_changes,
    sales_file,
    similar_incidents,
    word_index,
    words,
)
from tallyframe.plans.text_jobs import REPORTS, run_text_job
from tallyframe.sources.incident_files import load_incident_files
from tallyframe.sources.tables import read_table
from tallyframe.sources.text_files import read_lines
from tallyframe.streaming import jobs as streams

PLAN_MODULES = [
    landed_sales, landing_table, merged_table, current_sales, sales_changes, sales_file, conformed_sales, demand_forecast, price_reports, price_confidence, campaign, campaign_effects, campaign_models,
    numeric, incidents, incident_topics, similar_incidents, words, word_index,
]


#: Streams that keep one result current.
STREAMS = {
    "stream_revenue_by_country": streams.start_revenue_by_country,
    "stream_avg_price_by_country_product": streams.start_avg_price_by_country_product,
    "stream_priciest_market": streams.start_priciest_market,
    "stream_campaign_duration_range": streams.start_campaign_duration_range,
    "stream_word_frequencies": streams.start_word_frequencies,
    "stream_landing_volume_by_hour": streams.start_landing_volume_by_hour,
}


def jobs() -> dict:
    """Every ``<name>_job(spark, data_dir)`` of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for attr in dir(module):
            if attr.endswith("_job"):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a tallyframe job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name, e.g. revenue_by_country")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="output folder")
    parser.add_argument("--format", choices=["parquet", "text"], default="parquet")
    parser.add_argument("--replace", action="store_true", help="overwrite an existing output folder")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    parser.add_argument("--from-text", action="store_true", help="read the lines of a text file or folder and write a text report: " + ", ".join(REPORTS))
    parser.add_argument("--strict", action="store_true", help="with --from-text: fail on a bad line (duration and column jobs)")
    parser.add_argument("--single-file", action="store_true", help="with --from-text: write the report as one sorted file")
    parser.add_argument("--fields", help="with project_fields: the columns to keep, as name=position:type,... (positions from 1)")
    parser.add_argument("--checkpoint", help="a stream's checkpoint folder; streams: stream_landing_ingest, " + ", ".join(STREAMS))
    parser.add_argument("--quarantine", help="where stream_landing_ingest puts lines that can't be loaded")
    parser.add_argument("--continuous", action="store_true", help="keep a stream waiting for more files")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    known = REPORTS if args.from_text else [*available, *STREAMS, "stream_landing_ingest", "merge_into_table", "merge_months", "land_text_files", "load_incident_files", "write_sales_file", "project_fields"]
    if not (args.job and args.data_dir and args.output) or args.job not in known:
        parser.error("give a known job, an input and an output folder (see --list and --help)")
    if (args.strict or args.single_file) and not args.from_text:
        parser.error("--strict and --single-file need --from-text")
    if (args.job == "project_fields") != bool(args.fields):
        parser.error("project_fields and --fields go together")
    streaming = not args.from_text and args.job.startswith("stream_")
    if streaming and not (args.checkpoint and (args.quarantine or args.job in STREAMS)):
        parser.error("a stream needs --checkpoint, and stream_landing_ingest also --quarantine")
    spark = SparkSession.builder.appName(f"tallyframe-{args.job}").getOrCreate()
    if args.from_text:
        run_text_job(spark, args.job, args.data_dir, args.output, strict=args.strict, replace=args.replace, single_file=args.single_file)
        return 0
    if args.job == "merge_into_table":
        merged_table.merge_into_table(spark, args.output, read_table(spark, args.data_dir, "sales_landing"))
        return 0
    if args.job == "project_fields":
        fields = (re.fullmatch(r"(\w+)=(\d+):(\w+)", part.strip()) for part in args.fields.split(","))
        columns = {field[1]: (int(field[2]), field[3]) for field in fields}
        typed = project_fields(read_lines(spark, args.data_dir), columns).select(*columns)
        typed.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.output)
        return 0
    if args.job == "land_text_files":
        landing_table.land_text_files(spark, args.data_dir, args.output, replace=args.replace)
        return 0
    if args.job == "load_incident_files":
        load_incident_files(spark, args.data_dir, args.output, replace=args.replace)
        return 0
    if args.job == "write_sales_file":
        sales = current_sales.current_sales(current_sales.retail_sales(spark, args.data_dir), sales_file.FILE_COLUMNS)
        sales_file.write_sales_file(sales, args.output, replace=args.replace)
        return 0
    if args.job == "merge_months":
        merged_table.merge_stored_months(spark, args.data_dir, args.output)
        return 0
    if streaming:
        start = STREAMS.get(args.job, streams.start_landing_ingest)
        paths = [args.output, args.checkpoint] if args.job in STREAMS else [args.output, args.quarantine, args.checkpoint]
        start(spark, args.data_dir, *paths, once=not args.continuous).awaitTermination()
        return 0
    result = available[args.job](spark, args.data_dir)
    writer = (result.select("line") if args.format == "text" else result).write.mode("overwrite" if args.replace else "errorifexists")
    (writer.text if args.format == "text" else writer.parquet)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
