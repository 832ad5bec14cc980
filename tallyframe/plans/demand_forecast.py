"""Forecast the units that each product will sell.

All units together follow a straight line over the last quarters; each product gets its share of that line. Shares of
two years are steadier than any product's own trend, and the common trend carries the growth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.parsing import QUARTER_PATTERN
from tallyframe.plans.current_sales import current_sales, retail_sales
from tallyframe.session import scratch_path

#: Quarters that the trend and the shares are learned from.
LEARNED_QUARTERS = 8


def quarter_number(quarter: Column) -> Column:
    """Quarters counted from year 0; NULL for text that is no quarter."""
    part = lambda group: F.regexp_extract(quarter, QUARTER_PATTERN, group).try_cast("int")
    return part(2) * 4 + part(1) - 1


def quarter_name(number: Column) -> Column:
    return F.format_string("Q%d %04d", number % 4 + 1, F.floor(number / 4))


def quarterly_units(current: DataFrame) -> DataFrame:
    """``product, at, units``: the units of every product and quarter that has sales; ``at`` counts quarters."""
    counted = F.col("product").isNotNull() & (F.abs("quantity") < float("inf"))
    rows = current.where(counted).select("product", quarter_number(F.col("quarter")).alias("at"), "quantity")
    return rows.where("at is not null").groupBy("product", "at").agg(F.sum("quantity").alias("units"))


def forecast_units(units: DataFrame, quarters: int = 4) -> DataFrame:
    """``product, quarter, forecast_units`` for the quarters after the last one in ``units``, never below 0.

    Every product in ``units`` gets a forecast; one without sales in the learned quarters is forecast at 0.
    """
    last = units.select(F.max("at")).scalar()
    recent = F.col("at") > last - LEARNED_QUARTERS
    products = units.groupBy("product").agg(F.coalesce(F.sum(F.when(recent, F.col("units"))), F.lit(0.0)).alias("own"))
    totals = units.where(recent).groupBy("at").agg(F.sum("units").alias("total"))
    slope = F.coalesce(F.regr_slope("total", F.col("at").cast("double")), F.lit(0.0))
    line = totals.select(F.struct(F.sum("total").alias("all"), F.avg("total").alias("mean"), F.avg("at").alias("middle"), slope.alias("slope"))).scalar()
    ahead = products.withColumn("line", line).withColumn("at", F.explode(F.sequence(last + 1, last + quarters)))
    expected = F.col("line.mean") + F.col("line.slope") * (F.col("at") - F.col("line.middle"))
    share = F.coalesce(F.try_divide(F.col("own"), F.col("line.all")), F.lit(0.0))
    return ahead.select("product", quarter_name(F.col("at")).alias("quarter"), F.greatest(share * expected, F.lit(0.0)).alias("forecast_units"))


def unit_demand_forecast(current: DataFrame, learn_until: str) -> DataFrame:
    """Forecast the four quarters after ``learn_until`` from sales up to it, to compare with what was sold then."""
    return forecast_units(quarterly_units(current).where(F.col("at") <= quarter_number(F.lit(learn_until))))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_sales(retail_sales(spark, data_dir), ["product", "quarter", "quantity"])


def next_units_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast for the four quarters after the last one in the table."""
    return forecast_units(quarterly_units(_current(spark, data_dir)))


def unit_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast for the next four quarters, and return the one for 2014 that earlier sales give."""
    next_units_forecast_job(spark, data_dir).write.parquet(scratch_path(spark, "units_forecast"))
    return unit_demand_forecast(_current(spark, data_dir), "Q4 2013")
