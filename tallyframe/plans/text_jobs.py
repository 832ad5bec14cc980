"""The report jobs over plain text files: an input path in, a text report out.

The input is a file or folder of the lines that exports deliver (LF, CR or CRLF
ends a line). Each report is ordered by the bytes of its key, the text before
the first tab.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans import campaign, landed_sales, numeric, price_reports, words
from tallyframe.sinks.reports import double_text, float_text, tab_line, text, write_report
from tallyframe.sources.campaign import strict_duration_lines
from tallyframe.sources.landing import classify_lines
from tallyframe.sources.numeric import bad_numeric_lines
from tallyframe.sources.text_files import read_lines


def _sales(lines: DataFrame) -> DataFrame:
    """Typed sales lines; a file read by path is its own latest delivery."""
    return classify_lines(lines).where(~F.col("is_header") & F.col("country").isNotNull())


def _extremes(lines: DataFrame, precision: str) -> DataFrame:
    shown = float_text if precision == "float" else double_text
    found = numeric.column_extremes_long(numeric.column_min_max(lines, precision=precision))
    return found.select("order", tab_line(text(F.col("column_index")), shown(F.col("value"))).alias("line"))


def _reported(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("file_name").alias("report_file"), "line_no", "line")


#: What each job reports from lines of text.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "word_frequencies": lambda lines: words.word_report_lines(words.word_count(lines, "line")),
    "revenue_by_country": lambda lines: landed_sales.revenue_report_lines(landed_sales.revenue_by_country(_sales(lines))),
    "revenue_by_country_year": lambda lines: landed_sales.revenue_year_report_lines(landed_sales.revenue_by_country_year(_sales(lines))),
    "avg_price_by_country": lambda lines: landed_sales.avg_price_country_report_lines(landed_sales.avg_price_by_country(_sales(lines))),
    "avg_price_by_country_product": lambda lines: landed_sales.avg_price_report_lines(landed_sales.avg_price_by_country_product(_sales(lines))),
    "priciest_country_from_reports": lambda lines: landed_sales.priciest_report_lines(price_reports.priciest_country_from_reports(_reported(lines))),
    "campaign_duration_range": lambda lines: campaign.duration_range_report_lines(campaign.campaign_duration_range(lines)),
    "column_min_max_float": lambda lines: _extremes(lines, "float"),
    "column_min_max_double": lambda lines: _extremes(lines, "double"),
}


def _require_good_lines(job: str, lines: DataFrame) -> None:
    """Raise an error that names a line which the job would leave out, if there is one."""
    if job == "campaign_duration_range":  # blank lines and headers hold no call, so they are not bad
        bad = strict_duration_lines(lines).where(F.col("reason").isin("short", "bad_duration"))
    elif job in ("column_min_max_float", "column_min_max_double"):
        bad = bad_numeric_lines(lines)
    else:
        raise ValueError(f"{job} has no strict mode")
    if found := bad.select("reason", "file_name", F.left("line", F.lit(200)).alias("line")).first():
        raise ValueError(f"{found['reason']} in {found['file_name']}: {found['line']}")


def run_text_job(spark: SparkSession, job: str, source: str, output: str, *, strict: bool = False, replace: bool = False, single_file: bool = False) -> None:
    """Run ``job`` over the text at ``source`` and write its report to the folder ``output``.

    Fails if ``output`` exists, unless ``replace`` is set. With ``strict``, which the duration and column jobs offer, a
    bad line fails the job before anything is written; otherwise bad lines are left out. With ``single_file`` the report
    is one sorted file.
    """
    lines = read_lines(spark, source).withColumn("line_no", F.lit(None).cast("long"))
    if strict:
        _require_good_lines(job, lines)
    report = REPORTS[job](lines)
    place = [c for c in report.columns if c != "line"]
    key = F.substring_index("line", "\t", 1)
    write_report(report.orderBy(key, *place, "line"), output, replace=replace, sort=False, single_file=single_file)
