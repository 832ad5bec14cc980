"""Deliveries merged run by run. All sales lines here are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from tallyframe.cli import main
from tallyframe.plans import merged_table
from tallyframe.plans.current_sales import current_sales, retail_sales
from tallyframe.plans.landing_table import merge_landing_into_sales
from tallyframe.plans.merged_table import create_merged_table, merge_by_month, merge_into_table, merge_journal, merge_stored_months, read_merged_table
from tallyframe.sources.landing import LANDING_SCHEMA, loaded_with_arrival
from tallyframe.sources.tables import RETAIL_SALES_COLUMNS, read_table
from helpers import rows

UTC = datetime.timezone.utc


def line(country, quarter="Q1 2013", revenue="10.00", quantity="2"):
    return f"{country},Web,Golf Shop,Golf,Irons,Iron 7,2013,{quarter},{revenue},{quantity},0.5"


def landing(spark, *deliveries):
    return spark.createDataFrame([(f, n, t, datetime.datetime(2013, m, 3, tzinfo=UTC)) for f, n, t, m in deliveries], LANDING_SCHEMA)


def sales(spark, *countries):
    at = datetime.datetime(2013, 1, 1, tzinfo=UTC)
    made = [(i, c, "Web", "Golf Shop", "Golf", "Irons", "Iron 7", "2013", "Q1 2013", None, 1.0, 0.5, "f", at) for i, c in enumerate(countries)]
    types = dict(record_id="long", revenue="decimal(18,2)", quantity="double", gross_margin="double", loaded_at="timestamp")
    return spark.createDataFrame(made, ", ".join(f"{c} {types.get(c, 'string')}" for c in RETAIL_SALES_COLUMNS))


#: Line 1 first repeats a stored sale, then moves to another country, then to another quarter, and is then cut off.
DELIVERIES = [
    ("a", 1, line("DE"), 2), ("a", 2, line("FR"), 2), ("a", 1, line("US"), 3), ("a", 1, line("US", "Q2 2013"), 4),
    ("b", 1, line("DE", revenue="99.00"), 4), ("a", 1, "cut,off", 6), ("a", 2, line("FR"), 7), ("b", 1, "", 8), ("a", 2, "", 8),
]

month = lambda m: datetime.date(2013, m, 1)

#: What each month changes, from two stored sales (DE and IT) on.
JOURNAL = [
    (month(2), 2, 1, 1, 0, 3),  # FR is new, DE has another revenue
    (month(3), 1, 1, 1, 0, 4),  # US is new, DE is as it was stored
    (month(4), 2, 1, 1, 1, 4),  # US moves to another quarter, DE changes
    (month(6), 1, 0, 0, 1, 3),
    (month(7), 1, 0, 0, 0, 3),
    (month(8), 2, 0, 1, 1, 2),
]


def at_once(current, raw):
    return rows(merge_landing_into_sales(current, loaded_with_arrival(raw)))


def test_merging_in_steps_equals_merging_at_once(spark, tmp_path):
    current, path = sales(spark, "DE", "IT"), str(tmp_path / "t")
    create_merged_table(current, path)
    for n in range(1, len(DELIVERIES) + 1):
        found = rows(merge_into_table(spark, path, landing(spark, DELIVERIES[n - 1])))
        assert found == at_once(current, landing(spark, *DELIVERIES[:n])), DELIVERIES[n - 1]
    assert rows(merge_into_table(spark, path, landing(spark, *DELIVERIES[:5]))) == found  # old deliveries change nothing
    with pytest.raises(ValueError):
        create_merged_table(current, path)


def test_journal(spark, tmp_path):
    path = str(tmp_path / "t")
    create_merged_table(sales(spark, "DE", "IT"), path)
    journal = merge_by_month(spark, path, landing(spark, *DELIVERIES))
    assert sorted(map(tuple, journal.collect())) == JOURNAL
    assert sorted(map(tuple, merge_by_month(spark, path, landing(spark, *DELIVERIES)).collect())) == JOURNAL


def test_lines_of_all_months_are_compared_at_once(spark, tmp_path, monkeypatch):
    """Also with lines that earlier merges stored: the months from June on take those away or deliver them again."""
    path, compared, compare = str(tmp_path / "t"), [], merged_table._new_lines
    monkeypatch.setattr(merged_table, "_new_lines", lambda *found: compared.append(found) or compare(*found))
    create_merged_table(sales(spark, "DE", "IT"), path)
    merge_by_month(spark, path, landing(spark, *DELIVERIES[:5]))
    assert sorted(map(tuple, merge_by_month(spark, path, landing(spark, *DELIVERIES)).collect())) == JOURNAL
    assert len(compared) == 2


def test_a_run_writes_only_the_sales_it_changes(spark, tmp_path):
    path = tmp_path / "t"
    create_merged_table(sales(spark, *(f"C{i}" for i in range(50))), str(path))
    before = set(path.rglob("*.parquet"))
    merge_into_table(spark, str(path), landing(spark, ("a", 1, line("C7"), 2), ("a", 2, line("new"), 2)))
    after = set(path.rglob("*.parquet"))
    assert before <= after
    written = [str(f) for f in after - before if not {"landed", "journal"} & set(f.relative_to(path).parts)]
    assert sorted(r.retailer_country for r in spark.read.parquet(*written).collect()) == ["C7", "new"]


@pytest.mark.parametrize("stop", ["landed", "changes", "sales"])
def test_a_stopped_run_is_run_again(spark, tmp_path, monkeypatch, stop):
    current, path, raw = sales(spark, "DE", "IT"), str(tmp_path / "t"), landing(spark, *DELIVERIES[:5])
    create_merged_table(current, path)
    merge_by_month(spark, path, landing(spark, *DELIVERIES[:3]))

    def stopped(*_):
        raise KeyboardInterrupt

    at = {"landed": "_changes", "changes": "freeze", "sales": "_write_journal"}[stop]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(merged_table, at, stopped)
        merge_by_month(spark, path, raw)
    assert sorted(map(tuple, merge_by_month(spark, path, raw).collect())) == JOURNAL[:3]
    assert rows(read_merged_table(spark, path)) == at_once(current, raw)


def test_stored_months(spark, odd, tmp_path):
    path = str(tmp_path / "t")
    assert main(["merge_months", odd, path]) == 0
    journal = sorted(merge_journal(spark, path).collect())
    current, raw = current_sales(retail_sales(spark, odd)), read_table(spark, odd, "sales_landing")
    assert rows(read_merged_table(spark, path)) == at_once(current, raw)
    assert journal[-1].table_rows == len(at_once(current, raw))
    before = current.count()
    for run in journal:
        assert run.table_rows == before + run.inserted - run.removed
        before = run.table_rows
    assert sum(r.landed_lines for r in journal) == raw.select("file_name", "line_no", "arrived_at").distinct().count()
    assert rows(merge_stored_months(spark, odd, path)) == rows(merge_journal(spark, path)) and len(journal) == merge_journal(spark, path).count()
