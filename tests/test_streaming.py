"""Streaming jobs: stop and restart over arriving files; the result equals the batch job."""

import datetime
from tallyframe.plans.landed_sales import (
    avg_price_by_country_product,
    load_sales_landing,
    priciest_market_per_product,
    revenue_by_country,
)
from tallyframe.sources.landing import QUARANTINE_COLUMNS, quarantine_sales_lines
from tallyframe.sources.tables import read_table
from tallyframe.streaming import jobs

from helpers import rows


def test_landing_ingest_restarts_without_loss_or_duplicates(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "sales_landing")
    src, table, quarantine, ckpt = (str(tmp_path / n) for n in ("src", "table", "quarantine", "ckpt"))
    files = sorted(r[0] for r in raw.select("file_name").distinct().collect())
    first, second = files[: len(files) // 2], files[len(files) // 2 :]
    raw.where(raw.file_name.isin(first)).repartition(3, "file_name").write.parquet(src)
    jobs.start_landing_ingest(spark, src, table, quarantine, ckpt, max_files_per_trigger=1)
    # the rest arrives, plus a redelivery of an already loaded file
    raw.where(raw.file_name.isin(second)).repartition(3, "file_name").write.mode("append").parquet(src)
    raw.where(raw.file_name == first[0]).coalesce(1).write.mode("append").parquet(src)
    jobs.start_landing_ingest(spark, src, table, quarantine, ckpt, max_files_per_trigger=1)
    jobs.start_landing_ingest(spark, src, table, quarantine, ckpt, max_files_per_trigger=1)
    assert rows(jobs.read_ingested(spark, table)) == rows(load_sales_landing(raw))
    assert rows(jobs.read_ingested(spark, quarantine, QUARANTINE_COLUMNS)) == rows(quarantine_sales_lines(raw))


def test_word_count_change_log_restarts(spark, sf001, tmp_path):
    from tallyframe.plans.words import word_frequencies

    reports = read_table(spark, sf001, "incident_reports")
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    reports.where("report_id % 2 = 0").repartition(3).write.parquet(src)
    jobs.start_word_frequencies(spark, src, out, ckpt, max_files_per_trigger=1)
    reports.where("report_id % 2 = 1").repartition(2).write.mode("append").parquet(src)
    jobs.start_word_frequencies(spark, src, out, ckpt, max_files_per_trigger=1)
    jobs.start_word_frequencies(spark, src, out, ckpt, max_files_per_trigger=1)
    assert rows(jobs.read_word_frequencies(spark, out)) == rows(word_frequencies(reports))


def test_a_corrected_delivery_replaces_the_first(spark, tmp_path):
    """Batches and streams agree where lines are corrected, withdrawn, repaired, or arrive out of order."""
    line = lambda country, product, revenue, quantity: f"{country},Web,Shop,Line,Type,{product},2012,Q1 2012,{revenue},{quantity},0.5"
    first = [("a", 1, line("Peru", "Lamp", "100.50", "3"), 10), ("a", 2, line("Peru", "Tent", "7.00", "0.1"), 10),
             ("a", 3, "broken", 10), ("a", 4, line("Chile", "Tent", "9.00", "2"), 10), ("b", 1, line("Chile", "Lamp", "5.00", "1"), 50)]
    second = [("a", 1, line("Peru", "Lamp", "200.00", "4"), 20), ("a", 2, "withdrawn", 20),
              ("a", 3, line("Peru", "Rope", "x", "1"), 20), ("a", 4, line("Togo", "Tent", "9.00", "2"), 20), ("b", 1, line("Chile", "Lamp", "1.00", "1"), 40)]
    table = lambda rows: spark.createDataFrame(rows, "file_name string, line_no long, line string, s long").selectExpr(
        "file_name", "line_no", "line", "timestamp_seconds(s) arrived_at")
    raw = table(first + second)
    loaded = load_sales_landing(raw)
    expected = {
        jobs.start_revenue_by_country: revenue_by_country(loaded),
        jobs.start_avg_price_by_country_product: avg_price_by_country_product(loaded),
        jobs.start_priciest_market: priciest_market_per_product(loaded),
    }
    paths = {start: [str(tmp_path / f"{start.__name__}-{n}") for n in ("out", "ckpt")] for start in expected}
    src, out, quarantine, ckpt = (str(tmp_path / n) for n in ("src", "table", "quarantine", "ckpt"))
    for delivery in (first, second, second):
        table(delivery).coalesce(1).write.mode("append").parquet(src)
        jobs.start_landing_ingest(spark, src, out, quarantine, ckpt)
        for start, (result, checkpoint) in paths.items():
            start(spark, src, result, checkpoint)
    assert rows(jobs.read_ingested(spark, out)) == rows(loaded)
    assert rows(jobs.read_ingested(spark, quarantine, QUARANTINE_COLUMNS)) == rows(quarantine_sales_lines(raw))
    for start, batch in expected.items():
        assert rows(spark.read.parquet(paths[start][0]).select(*batch.columns)) == rows(batch), start.__name__


def test_quantities_corrected_to_nothing_give_no_price(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    line = lambda quantity: f"DE,Web,Shop,Line,Type,Tent,2013,Q1 2013,10.00,{quantity},0.5"
    steps = [[0.1, 0.2, 0.3], [0, 0.2, 0.3], [0, 0, 0.3], [0, 0, 0]]
    for at, quantities in enumerate(steps):  # made-up deliveries, each correcting one more line
        lines = [("f", n, line(q), datetime.datetime(2013, 1, 1 + at)) for n, q in enumerate(quantities, 1)]
        spark.createDataFrame(lines, jobs.LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        jobs.start_avg_price_by_country_product(spark, src, out, ckpt)
        batch = avg_price_by_country_product(load_sales_landing(spark.read.parquet(src)))
        assert rows(spark.read.parquet(out)) == rows(batch)
    assert spark.read.parquet(out).first().avg_price is None
