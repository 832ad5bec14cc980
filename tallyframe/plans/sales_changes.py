"""How reported revenue changed: as it became known, and what drove it.

:func:`revenue_as_known_over_time` replays late loads and restatements;
:func:`revenue_change_drivers` splits a country's yearly change into prices,
volumes and the range of products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.parsing import FOUR_DIGIT_YEAR_PATTERN, QUARTER_PATTERN
from tallyframe.plans.current_sales import current_sales, retail_sales
from tallyframe.sources.tables import SALES_KEY


def revenue_as_known_over_time(sales: DataFrame) -> DataFrame:
    """Each sales quarter's revenue as known at every later quarter end that brought a record of it.

    Of each sales key, the last version loaded in a calendar quarter is compared with the one before it. Only these
    changes are summed and then added up over time, so no record is counted again for each date.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    known = F.timestamp_seconds(F.unix_date(F.add_months(F.trunc(day, "quarter"), 3)).cast("long") * 86_400)
    records = sales.where(F.col("quarter").rlike(QUARTER_PATTERN)).select(*SALES_KEY, known.alias("known_at"), F.struct("loaded_at", "record_id", "revenue").alias("v"))
    versions = records.groupBy(*SALES_KEY, "known_at").agg(F.max("v").alias("v"))
    old = F.lag("v").over(Window.partitionBy(*SALES_KEY).orderBy("known_at"))
    money = lambda version: F.coalesce(version["revenue"], F.lit(0))
    counted = lambda version: version["revenue"].isNotNull().cast("int")
    steps = versions.withColumn("old", old).groupBy("quarter", "known_at").agg(
        F.count_if(F.col("old").isNull()).alias("records"),
        F.sum(money(F.col("v")) - money(F.col("old"))).alias("revenue"),
        F.sum(counted(F.col("v")) - counted(F.col("old"))).alias("with_revenue"),
    )
    over_time = Window.partitionBy("quarter").orderBy("known_at")
    total = F.when(F.sum("with_revenue").over(over_time) > 0, F.sum("revenue").over(over_time)).cast("decimal(28,2)")
    totals = steps.select("quarter", "known_at", F.sum("records").over(over_time).alias("records"), total.alias("total_revenue"))
    return totals.withColumn("revenue_change", (F.col("total_revenue") - F.lag("total_revenue").over(over_time)).cast("decimal(29,2)"))


def revenue_change_drivers(current: DataFrame) -> DataFrame:
    """Each country's revenue change from year to year as the sum of a price, a volume and a range effect.

    A product counts for prices and volumes if it was sold in both years and neither year's quantities add up to 0.
    Its volume effect is priced at the earlier year's price; the price effect applies to the later year's quantity.
    Every year is paired with the one before by grouping, without a join.
    """
    known = F.col("retailer_country").isNotNull() & F.col("product").isNotNull() & F.col("revenue").isNotNull()
    counted = F.col("quantity").isNotNull() & ~F.isnan("quantity") & F.col("year").rlike(FOUR_DIGIT_YEAR_PATTERN)
    by_year = current.where(known & counted).groupBy("retailer_country", "product", F.col("year").cast("int").alias("sold")).agg(
        F.sum("revenue").alias("r"), F.sum("quantity").alias("q")
    )
    # Each year's sums stand for that year (1) and for the start of the next one (0).
    sides = F.explode(F.array(F.lit(0), F.lit(1))).alias("side")
    paired = by_year.select("retailer_country", "product", "r", "q", "sold", sides).groupBy("retailer_country", "product", (F.col("sold") + 1 - F.col("side")).alias("year"))
    pairs = paired.agg(*(F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{c}{side}") for c in ("r", "q") for side in (0, 1)))
    comparable = F.coalesce((F.col("q0") != 0) & (F.col("q1") != 0), F.lit(False))
    price0, price1 = (F.try_divide(F.col(f"r{side}").cast("double"), F.col(f"q{side}")) for side in (0, 1))
    change = F.coalesce("r1", F.lit(0)) - F.coalesce("r0", F.lit(0))
    effect = lambda amount, of: F.coalesce(F.sum(F.when(of, amount)), F.lit(0.0)).cast("double")
    return pairs.groupBy("retailer_country", "year").agg(
        F.sum(change).cast("decimal(29,2)").alias("revenue_change"),
        effect((price1 - price0) * F.col("q1"), comparable).alias("price_effect"),
        effect((F.col("q1") - F.col("q0")) * price0, comparable).alias("volume_effect"),
        effect(change, ~comparable).alias("range_effect"),
        F.count("r0").alias("before"), F.count("r1").alias("now"),
    ).where("before > 0 and now > 0").drop("before", "now")


def revenue_as_known_over_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_as_known_over_time(retail_sales(spark, data_dir))


def revenue_change_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_change_drivers(current_sales(retail_sales(spark, data_dir), ["retailer_country", "product", "year", "revenue", "quantity"]))
