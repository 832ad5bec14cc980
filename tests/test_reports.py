"""Text reports: layouts, order, refusal to overwrite, and replace mode."""

import pytest
from pyspark.errors import AnalysisException

from tallyframe.plans.landed_sales import avg_price_by_country_product, avg_price_text_report, landed
from tallyframe.plans.numeric import column_min_max, numeric_lines, write_extremes_report
from tallyframe.sinks.reports import write_report


def test_avg_price_report_is_sorted_and_numbered(spark, sf001):
    report = avg_price_text_report(avg_price_by_country_product(landed(spark, sf001))).orderBy("line_no").collect()
    lines = [r["line"] for r in report]
    assert [r["line_no"] for r in report] == list(range(1, len(lines) + 1))
    assert lines == sorted(lines, key=lambda s: s.encode())
    key, price = lines[0].split("\t")
    assert key.endswith(",") and ", " in key and ("." in price or price == "NaN")


def test_write_report_refuses_existing_folder(spark, tmp_path):
    lines = spark.createDataFrame([("b\t2",), ("a\t1",)], "line string")
    path = str(tmp_path / "report")
    write_report(lines, path)
    with pytest.raises(AnalysisException):
        write_report(lines, path)
    write_report(spark.createDataFrame([("c\t3",)], "line string"), path, replace=True)
    assert [r[0] for r in spark.read.text(path).collect()] == ["c\t3"]


def test_extremes_report_order(spark, sf001, tmp_path):
    path = str(tmp_path / "extremes")
    write_extremes_report(column_min_max(numeric_lines(spark, sf001)), path)
    keys = [r[0].split("\t")[0] for r in spark.read.text(path).collect()]
    idx = [int(k) for k in keys]
    assert idx == sorted(idx) and all(idx.count(i) == 2 for i in set(idx))
