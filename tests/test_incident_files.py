"""Loading incident CSV files that the tests write."""

import datetime

import pytest
from pyspark.errors import AnalysisException

from tallyframe.sources.incident_files import INCIDENT_FIELDS, load_incident_files

HEADER = ",".join(INCIDENT_FIELDS)


def load(spark, tmp_path, *files, name="tables", **options):
    folder = tmp_path / f"files-{name}"
    folder.mkdir(exist_ok=True)
    for i, text in enumerate(files):
        (folder / f"{i}.csv").write_bytes(text if isinstance(text, bytes) else text.encode())
    return {r.report_id: r for r in load_incident_files(spark, str(folder), str(tmp_path / name), **options).collect()}


def test_records_dates_and_times(spark, tmp_path):
    summary = ' Two\r\nlines, "quoted"\nand\rmore '
    quoted = '"' + summary.replace('"', '""') + '"'
    found = load(
        spark, tmp_path,
        f"{HEADER}\n1,02/29/2020,c 07:05, Oslo ,Aero,,T1,R1,3,0,,{quoted}\n2,02/29/2021,24:00,,,,,,,,,\n",
        f"{HEADER}\n1,02/29/2020,c 07:05, Oslo ,Aero,,T1,R1,3,0,,{quoted}\n3,2020-12-31,23:59,\"\",,,,,,,,é\n4,1/2/2020,c  7:05,,,,,,,,,x\n")
    assert set(found) == {1, 2, 3, 4}
    assert tuple(found[1]) == (1, datetime.date(2020, 2, 29), 425, True, " Oslo ", "Aero", None, "T1", "R1", 3, 0, None, summary)
    assert tuple(found[2])[1:] == (None,) * 12
    assert found[3][1:5] == (datetime.date(2020, 12, 31), 1439, False, None) and found[3].summary == "é"
    unreadable = {tuple(r) for r in spark.read.parquet(str(tmp_path / "tables" / "unreadable")).collect()}
    assert unreadable == {(2, "occurred_on", "02/29/2021"), (2, "occurred_time", "24:00"), (4, "occurred_on", "1/2/2020"), (4, "occurred_time", "c  7:05")}


def test_malformed_records_go_to_quarantine(spark, tmp_path):
    found = load(spark, tmp_path, f"{HEADER}\n1,,,,,,,,1,2,3,good\n2,,short\n3,,,,,,,,many,2,3,text\n,,,,,,,,1,2,3,nameless\n5,,,,,,,,1,2,3,long,er\n")
    assert set(found) == {1}
    bad = [r[0] for r in spark.read.parquet(str(tmp_path / "tables" / "quarantine")).collect()]
    assert len(bad) == 4 and all(any(word in text for text in bad) for word in ("short", "many", "nameless", "long"))


def test_windows_files_and_byte_order_marks(spark, tmp_path):
    found = load(spark, tmp_path, b"\xef\xbb\xbf" + f'{HEADER}\r\n1,,,,,,,,1,2,3,"a\r\nb\nc"\r\n2,,,,,,,,1,2,3,plain\r\n'.encode())
    assert found[1].summary == "a\nb\nc" and found[2].summary == "plain"


def test_existing_tables_and_other_headers(spark, tmp_path):
    one = f"{HEADER}\n1,,,,,,,,1,2,3,a\n"
    load(spark, tmp_path, one)
    with pytest.raises(AnalysisException):
        load(spark, tmp_path, one)
    assert set(load(spark, tmp_path, one.replace("\n1", "\n7"), replace=True)) == {7}
    with pytest.raises(Exception, match="header"):
        load(spark, tmp_path, one.replace("aboard", "crew"), name="other")
