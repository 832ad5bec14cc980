"""Sales analyses on small made-up tables, with answers worked out by hand."""

import datetime
import decimal

from pyspark.sql import functions as F

from tallyframe.plans.conformed_sales import conformed_sales, unconformed_sales
from tallyframe.plans.current_sales import current_sales, retail_sales
from tallyframe.plans.demand_forecast import forecast_units, quarterly_units, unit_demand_forecast
from tallyframe.plans.sales_changes import revenue_as_known_over_time, revenue_change_drivers
from tallyframe.sources.tables import RETAIL_SALES_COLUMNS

TYPES = dict(record_id="long", revenue="decimal(18,2)", quantity="double", gross_margin="double", loaded_at="timestamp")


def sales(spark, *records):
    """Sales records from their id, country, product, quarter, revenue, quantity and day of loading."""
    made = []
    for record_id, country, product, quarter, revenue, quantity, loaded in records:
        at = datetime.datetime.fromisoformat(loaded).replace(tzinfo=datetime.timezone.utc)
        revenue = None if revenue is None else decimal.Decimal(revenue)
        made.append((record_id, country, "Web", "Shop", "own line", "own type", product, quarter[-4:], quarter, revenue, quantity, 0.5, "f", at))
    return spark.createDataFrame(made, ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in RETAIL_SALES_COLUMNS))


def test_revenue_as_known(spark):
    table = sales(
        spark,
        (1, "DE", "A", "Q1 2013", 10, 1.0, "2013-04-01"),  # known at the start of July, not of April
        (1, "DE", "A", "Q1 2013", 10, 1.0, "2013-04-01"),
        (2, "DE", "A", "Q1 2013", 12, 1.0, "2013-05-01"),  # corrected within the same quarter
        (3, "FR", "A", "Q1 2013", 5, 1.0, "2013-12-31"),
        (4, "DE", "A", "Q1 2013", None, 1.0, "2014-02-01"),
        (5, "FR", "A", "Q1 2013", None, 1.0, "2014-04-01"),
        (6, "FR", "A", "Quarter", 99, 1.0, "2014-04-01"),
    )
    found = [(r.known_at.strftime("%Y-%m"), r.records, r.total_revenue, r.revenue_change) for r in sorted(revenue_as_known_over_time(table).collect())]
    assert found == [("2013-07", 1, 12, None), ("2014-01", 2, 17, 5), ("2014-04", 2, 5, -12), ("2014-07", 2, None, None)]


def test_drivers_add_up(spark):
    table = sales(
        spark,
        (1, "DE", "A", "Q1 2012", 20, 10.0, "2013-01-01"), (2, "DE", "A", "Q1 2013", 36, 12.0, "2013-05-01"),  # 2 to 3 each, 10 to 12 units
        (3, "DE", "gone", "Q1 2012", 7, 1.0, "2013-01-01"), (4, "DE", "new", "Q1 2013", 9, 1.0, "2013-05-01"),
        (5, "DE", "zero", "Q1 2012", 3, 0.0, "2013-01-01"), (6, "DE", "zero", "Q1 2013", 4, 5.0, "2013-05-01"),
        (7, "FR", "A", "Q1 2012", 20, 10.0, "2013-01-01"), (8, "FR", "A", "Q1 2014", 20, 10.0, "2014-05-01"),
    )
    row, = revenue_change_drivers(table).collect()
    assert tuple(row) == ("DE", 2013, 19, 12.0, 4.0, 3.0)


def test_a_restatement_under_another_spelling_replaces_the_record(spark):
    table = sales(
        spark,
        (1, "United States", "A", "Q2 2013", 1, 1.0, "2013-07-01"), (2, " UNITED states ", "A", "Q2 2013", 2, 1.0, "2013-08-01"),
        (3, "élan", "B", "Q4 2013", 3, 1.0, "2013-07-01"), (4, "Nowhere ", None, "Q1 2013", 4, 1.0, "2013-07-01"),
        (5, "Retailer country", "Product", "Quarter", None, None, "2013-07-01"), (5, "Retailer country", "Product", "Quarter", None, None, "2013-07-01"),
    )
    markets = spark.createDataFrame([("United States", "Americas"), ("ÉLAN", "one"), ("Élan", "two")], "country string, market_region string")
    catalog = spark.createDataFrame([("A", "line", "type")], "product string, product_line string, product_type string")
    found = {r.record_id: (r.country, r.market_region, r.product_line, str(r.quarter_start)) for r in conformed_sales(table, markets, catalog).collect()}
    assert found == {
        2: ("United States", "Americas", "line", "2013-04-01"), 3: ("ÉLAN", "one", "own line", "2013-10-01"), 4: ("Nowhere ", None, "own line", "2013-01-01"),
    }
    assert [r.record_id for r in unconformed_sales(table).collect()] == [5]


def test_forecast_follows_the_common_trend(spark):
    units = [(p, 8000 + t, share * (100.0 + 10 * t)) for t in range(8) for p, share in (("A", 0.25), ("B", 0.75))]
    table = spark.createDataFrame([*units, ("old", 7000, 5.0)], "product string, at int, units double")
    found = {(r["product"], r.quarter): round(r.forecast_units, 6) for r in forecast_units(table, 2).collect()}
    assert found == {("A", "Q1 2002"): 45.0, ("B", "Q1 2002"): 135.0, ("A", "Q2 2002"): 47.5, ("B", "Q2 2002"): 142.5, ("old", "Q1 2002"): 0.0, ("old", "Q2 2002"): 0.0}


def test_forecast_beats_last_year_on_unseen_quarters(spark, sf001):
    current = current_sales(retail_sales(spark, sf001.replace("sf0.01", "sf0.1")))
    units = {(r["product"], r["at"]): r.units for r in quarterly_units(current).collect()}
    found = unit_demand_forecast(current, "Q4 2013").collect()
    assert len(found) == 4 * len({p for p, at in units if at < 2014 * 4})
    at = lambda quarter: int(quarter[3:]) * 4 + int(quarter[1]) - 1
    error = sum(abs(r.forecast_units - units.get((r["product"], at(r.quarter)), 0)) for r in found)
    last_year = sum(abs(units.get((r["product"], at(r.quarter) - 4), 0) - units.get((r["product"], at(r.quarter)), 0)) for r in found)
    assert error < 0.7 * last_year
    unseen = current.withColumn("quantity", F.expr("if(quarter like '%2014', quantity * 3, quantity)"))
    key = lambda rows: sorted((r["product"], r.quarter, round(r.forecast_units, 6)) for r in rows)
    assert key(unit_demand_forecast(unseen, "Q4 2013").collect()) == key(found)
