"""Lines as damaged or unusual files hold them; all values are made up for the tests."""

import datetime
import random
import statistics

from pyspark.sql import functions as F

from tallyframe.functions.parsing import DECIMAL_PATTERN, FLOAT_OR_SPECIAL_PATTERN, INTEGER_PATTERN, split_csv
from tallyframe.plans.current_sales import yoy_revenue_growth_by_country
from tallyframe.plans.landing_table import MERGED_COLUMNS, MERGED_SCHEMA
from tallyframe.plans.merged_table import create_merged_table, merge_into_table, read_merged_table
from tallyframe.sources.landing import classify_lines
from tallyframe.sources.text_files import read_sales


def test_long_quoted_fields(spark):
    field = 'x""y,' * 40_000
    lines = spark.createDataFrame([(f'a,"{field}",b',), ('a,"' + field,)], "line string")
    closed, unclosed = [r[0] for r in lines.select(split_csv(F.col("line"))).collect()]
    assert closed == ["a", field.replace('""', '"'), "b"]
    assert unclosed[0] == "a"


def test_numbers_before_a_line_break_are_bad(spark):
    values = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "v string")
    for pattern in (INTEGER_PATTERN, DECIMAL_PATTERN, FLOAT_OR_SPECIAL_PATTERN):
        assert [r[0] for r in values.select(F.col("v").rlike(pattern)).collect()] == [True, False, False]


def test_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("a\r",), ("a\r\r",), ("a\r\n",)], "line string")
    assert [r.clean for r in classify_lines(lines).collect()] == ["a", "a\r", "a\r\n"]


def test_doubled_quotes_in_sales_files(spark, tmp_path):
    (tmp_path / "sales.csv").write_text('A,Web,Shop,"Line ""9"", big",T,P,2012,Q1 2012,1.50,2,0.5\n')
    row = read_sales(spark, str(tmp_path / "sales.csv"), header=False).first()
    assert row[3] == 'Line "9", big' and row[5] == "P"


def test_merge_keeps_rows_without_a_quarter(spark, tmp_path):
    blank = dict.fromkeys(MERGED_SCHEMA.fieldNames())
    loaded = datetime.datetime(2012, 7, 1)
    rows = [tuple((blank | {"product": f"p{i}", "quarter": q, "version_at": loaded}).values()) for i, q in enumerate([None, None, "Q1 2012", "Q2 2012"])]
    path = str(tmp_path / "table")
    create_merged_table(spark.createDataFrame(rows, MERGED_SCHEMA).withColumn("loaded_at", F.col("version_at")), path)
    line = "A,Web,Shop,L,T,new,2012,,1.50,2,0.5"
    landed = spark.sql("select 'f.csv' file_name, 1L line_no, timestamp'2013-01-01 00:00:00' arrived_at").withColumn("line", F.lit(line))
    once = sorted((str(r.quarter), r["product"]) for r in merge_into_table(spark, path, landed).collect())
    assert once == [("", "new"), ("None", "p0"), ("None", "p1"), ("Q1 2012", "p2"), ("Q2 2012", "p3")]
    merge_into_table(spark, path, landed)
    assert sorted((str(r.quarter), r["product"]) for r in read_merged_table(spark, path).select(*MERGED_COLUMNS).collect()) == once


def test_growth_at_the_last_four_digit_year(spark):
    rows = [("A", "1000", 5), ("A", "9999", 7), ("A", "9998", 2)]
    current = spark.createDataFrame(rows, "retailer_country string, year string, revenue int").withColumn("revenue", F.col("revenue").cast("decimal(18,2)"))
    found = yoy_revenue_growth_by_country(current).collect()
    assert sorted((r.year, r.prior_revenue and int(r.prior_revenue)) for r in found) == [("1000", None), ("9998", None), ("9999", 2)]
