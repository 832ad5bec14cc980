from pyspark.sql import functions as F

from tallyframe.plans.landing_table import sales_landing_delivery_report


def test_gaps_over_an_hour_start_a_delivery(spark):
    rows = [("a", 1, 0), ("a", 2, 3600), ("a", 2, 3600), ("a", 3, 7201), ("a", 1, 7202), ("b", 1, 5), ("b", 1, 6)]
    raw = spark.createDataFrame([(f, n, s, "x") for f, n, s in rows], "file_name string, line_no long, s long, line string")
    raw = raw.select("file_name", "line_no", "line", F.timestamp_seconds("s").alias("arrived_at"))
    found = sales_landing_delivery_report(raw).select("file_name", "delivery_no", F.unix_seconds("first_arrival"), F.unix_seconds("last_arrival"), "lines")
    assert sorted(map(tuple, found.collect())) == [("a", 1, 0, 3600, 2), ("a", 2, 7201, 7202, 2), ("b", 1, 5, 6, 1)]
    assert sales_landing_delivery_report(raw.limit(0)).count() == 0
