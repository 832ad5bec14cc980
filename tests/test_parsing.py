"""Parsing of landed sales, campaign, numeric and price-report lines on small built rows."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tallyframe.sources.campaign import parse_calls, strict_duration_lines
from tallyframe.sources.landing import SALES_HEADER, load_sales_landing, quarantine_sales_lines
from tallyframe.sources.numeric import bad_numeric_lines, numeric_cells

T0 = datetime.datetime(2013, 1, 1, 0, 0, 0)
T1 = datetime.datetime(2013, 6, 1, 0, 0, 0)


def landing(spark, lines):
    return spark.createDataFrame(lines, "file_name string, line_no long, line string, arrived_at timestamp")


def test_landing_quotes_bom_cr_header_and_redelivery(spark):
    good = 'Chile,Web,Shop,Camp,Light,"Drift Dome, 2 Person",2012,Q1 2012,100.50,10,0.3'
    df = landing(
        spark,
        [
            ("a.csv", 1, "\ufeff" + SALES_HEADER, T0),
            ("a.csv", 2, good + "\r", T0),
            ("a.csv", 2, good + "\r", T1),  # the same file delivered again later
            ("a.csv", 3, '"Korea, Republic of",Fax,Shop,Camp,Light,Lamp,2012,Q1 2012,1,234.00,5,', T0),
            ("a.csv", 4, '"Say ""hi""",Fax,Shop,Camp,Light,Lamp,2012,Q1 2012,12O.50,bad,', T0),
            ("a.csv", 5, "", T0),
            ("a.csv", 6, " Chile,Fax,Shop,Camp,Light,Lamp,2012,Q1 2012,-3,0,", T0),
        ],
    )
    loaded = {r["line_no"]: r for r in load_sales_landing(df).collect()}
    assert sorted(loaded) == [2, 4, 6]
    assert loaded[2]["product"] == "Drift Dome, 2 Person"
    assert loaded[2]["revenue"] == Decimal("100.50") and loaded[2]["gross_margin"] == 0.3
    assert loaded[4]["country"] == 'Say "hi"' and loaded[4]["revenue"] is None and loaded[4]["quantity"] is None
    assert loaded[4]["gross_margin"] is None
    assert loaded[6]["country"] == " Chile" and loaded[6]["revenue"] == Decimal("-3.00") and loaded[6]["quantity"] == 0.0
    reasons = {r["line_no"]: r["reason"] for r in quarantine_sales_lines(df).collect()}
    assert reasons == {3: "field_count", 4: "bad_number", 5: "blank"}


def test_campaign_strict_and_call_parse(spark):
    lines = spark.createDataFrame(
        [
            ("e.csv", 1, "id,contact,month,day_of_week,duration,campaign,pdays,previous,poutcome,default,y"),
            ("e.csv", 2, "1,'mobile','may','tue',120,1,999,0,'none','no',0"),
            ("e.csv", 3, "2,'mobile','MAY','wed',-9,2,999,0,'none','no',1"),
            ("e.csv", 4, "3,'mobile','apr'"),
            ("e.csv", 5, "4,'mobile',may,'thu',129.0,1,999,0,'none','no',0"),
            ("e.csv", 6, ""),
            ("e.csv", 7, "1,'cellular','jun','fri',5,1,999,0,'none','no',1"),
        ],
        "file_name string, line_no long, line string",
    )
    strict = {r["line_no"]: (r["month"], r["duration"], r["reason"]) for r in strict_duration_lines(lines).collect()}
    assert strict[1][2] == "header" and strict[4][2] == "short" and strict[5][2] == "bad_duration" and strict[6][2] == "blank"
    assert strict[2] == ("'may'", 120, None) and strict[3] == ("'MAY'", -9, None)
    calls = {r["call_id"]: r for r in parse_calls(lines).collect()}
    assert sorted(calls) == [1, 2]
    assert calls[1]["contact"] == "mobile" and calls[1]["month"] == "may"  # line 2 wins over line 7
    assert calls[2]["month"] == "may" and calls[2]["duration"] == -9 and calls[2]["subscribed"] == 1


def test_numeric_rows_of_uneven_width(spark):
    lines = spark.createDataFrame(
        [
            ("m.csv", 1, "1.5,-4,3000000000,NaN,16777217"),
            ("m.csv", 2, "2.5,-1,4000000000,7,,"),
            ("m.csv", 3, "0.5,-9,,"),
            ("m.csv", 4, ",,,"),
            ("m.csv", 5, ""),
            ("m.csv", 6, "1,,2"),
            ("m.csv", 7, "1,x"),
            ("m.csv", 8, "1e3,2.5E-4,-Infinity"),
        ],
        "file_name string, line_no long, line string",
    )
    cells = numeric_cells(lines)
    widths = {r["line_no"]: r["w"] for r in cells.groupBy("line_no").agg(F.max("column_index").alias("w")).collect()}
    assert widths == {1: 5, 2: 4, 3: 2, 8: 3}
    bad = {r["line_no"]: r["reason"] for r in bad_numeric_lines(lines).collect()}
    assert bad == {5: "blank", 6: "empty_field", 7: "not_a_number"}
    v = {(r["line_no"], r["column_index"]): r["value"] for r in cells.collect()}
    assert v[(8, 1)] == 1000.0 and v[(8, 3)] == float("-inf") and v[(1, 4)] != v[(1, 4)]
