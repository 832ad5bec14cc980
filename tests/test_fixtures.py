"""The documented small inputs, written as text files and read back by the file readers."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.quality import mask_incomplete, require_valid, split_invalid
from tallyframe.plans.landed_sales import (
    avg_price_by_country,
    avg_price_by_country_product,
    mean_unit_price_by_country,
    priciest_market_per_product,
    revenue_by_country,
    revenue_by_country_year,
)
from tallyframe.plans.numeric import LEGACY_MAX_SEED, LEGACY_MIN_SEED
from tallyframe.plans.words import word_count
from tallyframe.sources.text_files import read_campaign, read_lines, read_numeric_rows, read_sales

SALES = """Chile,Web,Shop,Camp,Light,Lamp,2012,Q1 2012,100.00,10,0.3
Chile,Web,Shop,Camp,Light,Lamp,2013,Q2 2013,600.00,30,0.3
Chile,Fax,Shop,Camp,Shelter,Tent,2013,Q3 2013,900.00,10,0.4
Peru,Web,Shop,Camp,Light,Lamp,2012,Q1 2012,200.00,10,
Peru,Web,Shop,Camp,Shelter,Tent,2012,Q4 2012,900.00,10,0.4
Peru,Web,Shop,Camp,Shelter,Tent,2013,Q1 2013,50.00,bad,0.4
Togo,Web,Shop,Camp,Climb,Rope,2014,Q1 2014,bad,5,0.2
"""


def write(tmp_path, name, content):
    path = tmp_path / name
    path.write_bytes(content.encode("utf-8"))
    return str(path)


@pytest.fixture
def sales(spark, tmp_path):
    return read_sales(spark, write(tmp_path, "sales.csv", SALES), header=False)


def as_dict(df, *keys, value):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r[value] for r in df.collect()}


def test_sales_aggregates(sales):
    assert as_dict(revenue_by_country(sales), "country", value="total_revenue") == {"Chile": Decimal("1600.00"), "Peru": Decimal("1150.00")}
    assert as_dict(revenue_by_country_year(sales), "country", "year", value="total_revenue") == {
        ("Chile", "2012"): Decimal("100.00"), ("Chile", "2013"): Decimal("1500.00"),
        ("Peru", "2012"): Decimal("1100.00"), ("Peru", "2013"): Decimal("50.00"),
    }
    assert as_dict(avg_price_by_country(sales), "country", value="avg_price") == {"Chile": 32.0, "Peru": 55.0, "Togo": None}
    assert as_dict(avg_price_by_country_product(sales), "country", "product", value="avg_price") == {
        ("Chile", "Lamp"): 17.5, ("Chile", "Tent"): 90.0, ("Peru", "Lamp"): 20.0, ("Peru", "Tent"): 90.0, ("Togo", "Rope"): None,
    }
    best = {r["product"]: (r["country"], r["avg_price"]) for r in priciest_market_per_product(sales).collect()}
    assert best == {"Lamp": ("Peru", 20.0), "Tent": ("Chile", 90.0), "Rope": (None, None)}
    assert as_dict(mean_unit_price_by_country(sales), "country", value="avg_price") == {"Chile": 40.0, "Peru": 55.0, "Togo": None}


def test_sales_variations(spark, tmp_path):
    with_header = "Retailer country,Order method type,Retailer type,Product line,Product type,Product,Year,Quarter,Revenue,Quantity,Gross margin\n" + SALES
    df = read_sales(spark, write(tmp_path, "h.csv", with_header))
    assert sorted(as_dict(avg_price_by_country(df), "country", value="avg_price")) == ["Chile", "Peru", "Togo"]
    frac = read_sales(spark, write(tmp_path, "f.csv", "Chile,W,S,C,L,Lamp,2012,Q1 2012,10,2.5,0.1\n"), header=False)
    assert as_dict(avg_price_by_country(frac), "country", value="avg_price") == {"Chile": 4.0}
    zero = read_sales(spark, write(tmp_path, "z.csv", "Chile,W,S,C,L,Lamp,2012,Q1 2012,10,0,0.1\n"), header=False)
    assert as_dict(avg_price_by_country(zero), "country", value="avg_price") == {"Chile": None}
    big = read_sales(spark, write(tmp_path, "b.csv", "Chile,W,S,C,L,Lamp,2012,Q1 2012,16777216,1,0\nChile,W,S,C,L,Lamp,2012,Q1 2012,1,1,0\n"), header=False)
    assert as_dict(revenue_by_country(big), "country", value="total_revenue") == {"Chile": Decimal("16777217.00")}


def test_campaign_file(spark, tmp_path):
    text = "\n".join(
        [
            "1,'mobile','may','tue',120,1,0,0,'none','no',0",
            "2,'mobile','may','wed',30,1,0,0,'none','no',0",
            "3,'mobile','apr','thu',45,1,0,0,'none','no',0",
            "4,'mobile','jun','fri',-9,1,0,0,'none','no',0",
            "5,'mobile','jun','fri',-2,1,0,0,'none','no',0",
        ]
    )
    df = read_campaign(spark, write(tmp_path, "c.csv", text))
    got = {r["month"]: (r["lo"], r["hi"]) for r in df.groupBy("month").agg(F.min("duration").alias("lo"), F.max("duration").alias("hi")).collect()}
    assert got == {"'apr'": (45, 45), "'jun'": (-9, -2), "'may'": (30, 120)}


def test_numeric_file_and_seeds(spark, tmp_path):
    path = write(tmp_path, "n.csv", "1.5,-4,3000000000,NaN,16777217\n2.5,-1,4000000000,7\n0.5,-9,,\n")
    for dtype, fifth in (("double", 16777217.0), ("float", 16777216.0)):
        rows = read_numeric_rows(spark, path, dtype)
        cells = rows.select(F.posexplode("values").alias("pos", "v")).where(~F.isnan("v"))
        got = {r["pos"] + 1: (r["lo"], r["hi"]) for r in cells.groupBy("pos").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
        assert got[1] == (0.5, 2.5) and got[2] == (-9.0, -1.0) and got[3] == (3e9, 4e9) and got[4] == (7.0, 7.0)
        assert got[5] == (fifth, fifth)
    assert min(-1.0, LEGACY_MIN_SEED) == -1.0 and max(-1.0, LEGACY_MAX_SEED) == 0.0


def test_text_file_tokens(spark, tmp_path):
    df = read_lines(spark, write(tmp_path, "t.txt", "  red fox\tred\nRed fox,\fred\n\na\x0bb\n"))
    got = as_dict(word_count(df, "line"), "word", value="word_count")
    assert got == {"red": 3, "Red": 1, "fox": 1, "fox,": 1, "a\x0bb": 1}


def test_bad_value_policies(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", float("nan"), 3.0), ("b", None, 1.0)], "k string, x double, y double")
    valid, rejected = split_invalid(df, ["x"])
    assert valid.count() == 1 and rejected.count() == 2
    masked = {(r["k"], r["y"]) for r in mask_incomplete(df, ["x", "y"]).collect()}
    assert masked == {("a", 2.0), ("a", None), ("b", None)}
    with pytest.raises(Exception):
        require_valid(df, ["x"]).collect()
    assert require_valid(valid, ["x"]).count() == 1
