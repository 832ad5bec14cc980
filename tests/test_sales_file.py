"""The single sales file: its bytes, its order, and what reads back from it."""

import csv
import math

import pytest

from tallyframe.functions.render import plain_double_text
from tallyframe.plans.current_sales import current_sales, retail_sales
from tallyframe.plans.sales_file import FILE_COLUMNS, write_sales_file
from tallyframe.sources.landing import SALES_HEADER

SCHEMA = ", ".join(f"{c} {dict(revenue='decimal(18,2)', quantity='double', gross_margin='double').get(c, 'string')}" for c in FILE_COLUMNS)


def test_plain_numbers():
    shown = [489.0, 0.34754797, -0.5, 1e22, 5e-7, 2e-3, 123456789012345680.0, math.nan, -math.inf, None]
    assert [plain_double_text(x) for x in shown] == ["489", "0.34754797", "-0.5", "1" + "0" * 22, "0.0000005", "0.002", "123456789012345680", "NaN", "-Infinity", None]


def test_file_and_odd_fields(spark, tmp_path):
    from decimal import Decimal

    odd = ("Korea, Republic of", 'a "b"', "x\ny", "x\r", " s ", None, "", "Q1", Decimal("-5.00"), 3.0, math.nan)
    sales = spark.createDataFrame([odd, odd, ("É",) + (None,) * 10, ("Z",) + (None,) * 10], SCHEMA)
    path = tmp_path / "sales.csv"
    rows = write_sales_file(sales, str(path)).orderBy("record_no").collect()
    first = '"Korea, Republic of","a ""b""","x\ny","x\r", s ,,,Q1,-5.00,3,NaN'
    assert [tuple(r) for r in rows] == list(enumerate([SALES_HEADER, first, first, "Z" + "," * 10, "É" + "," * 10], 1))
    assert path.read_bytes() == "".join(r.record + "\n" for r in rows).encode()
    with pytest.raises(FileExistsError):
        write_sales_file(sales, str(path))
    assert write_sales_file(sales.limit(0), str(path), replace=True).count() == 1
    assert path.read_text() == SALES_HEADER + "\n" and [p.name for p in tmp_path.iterdir() if p.suffix != ".crc"] == ["sales.csv"]


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_stored_sales_read_back(spark, request, tmp_path, data):
    current = current_sales(retail_sales(spark, request.getfixturevalue(data))).select(*FILE_COLUMNS)
    written = write_sales_file(current, str(tmp_path / "sales.csv"))
    with open(tmp_path / "sales.csv", newline="", encoding="utf-8") as file:
        header, *found = csv.reader(file)
    assert ",".join(header) == SALES_HEADER and written.count() == len(found) + 1
    number = lambda x: "" if x is None else "nan" if math.isnan(x) else repr(float(x))
    want = [[*("" if v is None else str(v) for v in r[:9]), number(r[9]), number(r[10])] for r in current.collect()]
    assert sorted(want) == sorted([*r[:9], *(number(float(x)) if x else "" for x in r[9:])] for r in found)
