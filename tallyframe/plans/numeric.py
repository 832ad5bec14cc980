"""Per-column statistics of numeric matrix files of uneven width.

Good lines are unpivoted to one row per cell (``column_index`` from 1) and
aggregated per column index. Exploding and the partial aggregation run in
the same code-generated stage, so only a handful of rows per column and
task reach the shuffle.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.parsing import nan_to_null
from tallyframe.session import scratch_path
from tallyframe.sinks.reports import text, write_report
from tallyframe.sources.numeric import bad_numeric_lines, good_rows, numeric_cells
from tallyframe.sources.tables import read_table

# Seeds of the legacy per-column extremes: the maximum starts at 0 and the
# minimum at the largest 32-bit integer.
LEGACY_MAX_SEED = 0.0
LEGACY_MIN_SEED = 2147483647.0


def numeric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "numeric_lines").select("file_name", "line_no", "line")


def _finite(value):
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def column_min_max(lines: DataFrame, precision: str = "double", legacy_seeds: bool = False) -> DataFrame:
    """Least and greatest value per column index; NaN ignored, infinities count.

    ``precision="float"`` rounds each field's text straight to the nearest
    32-bit float first, as the single-precision variant of the job does.
    ``legacy_seeds`` starts the maximum at 0 and the minimum at 2^31 - 1
    (2^31 once rounded to float), as the legacy per-column reports did.
    """
    cells = numeric_cells(lines)
    if precision == "float":
        value = F.col("value_text").cast("float")
    else:
        value = F.col("value")
    out = cells.groupBy("column_index").agg(
        F.min(nan_to_null(value)).alias("min_value"), F.max(nan_to_null(value)).alias("max_value")
    )
    if legacy_seeds:
        kind = "float" if precision == "float" else "double"
        out = out.select(
            "column_index",
            F.least(F.col("min_value"), F.lit(LEGACY_MIN_SEED).cast(kind)).alias("min_value"),
            F.greatest(F.col("max_value"), F.lit(LEGACY_MAX_SEED).cast(kind)).alias("max_value"),
        )
    return out


def column_min_max_legacy(lines: DataFrame) -> DataFrame:
    """Per-column extremes with the legacy seeds applied (max from 0, min from 2^31 - 1)."""
    return column_min_max(lines, legacy_seeds=True)


def column_extremes_long(extremes: DataFrame) -> DataFrame:
    """Two labelled rows per column, the minimum then the maximum, with report order."""
    rows = F.array(
        F.struct(F.lit("min").alias("stat"), F.col("min_value").alias("value"), (F.col("column_index") * 2 - 1).alias("order")),
        F.struct(F.lit("max").alias("stat"), F.col("max_value").alias("value"), (F.col("column_index") * 2).alias("order")),
    )
    return extremes.select("column_index", F.inline(rows)).select(
        F.col("column_index").cast("int"), "stat", F.col("value").cast("double"), F.col("order").cast("int")
    )


def extremes_report_lines(extremes: DataFrame) -> DataFrame:
    """``index<TAB>min`` then ``index<TAB>max`` lines, with their report ``order``."""
    long = column_extremes_long(extremes)
    return long.select(
        "order", F.concat(text(F.col("column_index")), F.lit("\t"), text(F.col("value"))).alias("line")
    )


def write_extremes_report(extremes: DataFrame, path: str, replace: bool = False) -> None:
    """Write the extremes report in column order, min before max."""
    lines = extremes_report_lines(extremes).orderBy("order")
    write_report(lines, path, replace=replace, sort=False)


def numeric_column_summary(lines: DataFrame) -> DataFrame:
    """Count, mean and sample standard deviation of the finite values per column."""
    v = _finite(F.col("value"))
    out = numeric_cells(lines).groupBy("column_index").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev")
    )
    return out.withColumn("stddev", F.when(F.col("n") >= 2, F.col("stddev")))


def numeric_column_correlation(lines: DataFrame, columns: int = 5) -> DataFrame:
    """Pearson correlation of every pair of the first ``columns`` positions, in one pass."""
    rows = good_rows(lines)
    vals = {i: _finite(F.try_element_at("values", F.lit(i))) for i in range(1, columns + 1)}
    aggs = []
    for i, j in combinations(range(1, columns + 1), 2):
        both = vals[i].isNotNull() & vals[j].isNotNull()
        x, y = F.when(both, vals[i]), F.when(both, vals[j])
        aggs += [
            F.count(x).alias(f"n_{i}_{j}"),
            F.corr(x, y).alias(f"c_{i}_{j}"),
            F.var_samp(x).alias(f"vx_{i}_{j}"),
            F.var_samp(y).alias(f"vy_{i}_{j}"),
        ]
    wide = rows.agg(*aggs)
    pairs = []
    for i, j in combinations(range(1, columns + 1), 2):
        n = F.col(f"n_{i}_{j}")
        ok = (n >= 2) & (F.col(f"vx_{i}_{j}") > 0) & (F.col(f"vy_{i}_{j}") > 0)
        pairs.append(
            F.struct(
                F.lit(i).alias("column_i"),
                F.lit(j).alias("column_j"),
                n.cast("long").alias("n"),
                F.when(ok, F.col(f"c_{i}_{j}")).cast("double").alias("correlation"),
            )
        )
    return wide.select(F.inline(F.array(*pairs)))


def numeric_row_width_histogram(lines: DataFrame) -> DataFrame:
    return good_rows(lines).groupBy(F.size("values").cast("int").alias("width")).agg(F.count(F.lit(1)).alias("lines"))


COLUMN_QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_numeric_column_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    qs = F.array(*[F.lit(q) for q in COLUMN_QUANTILES])
    finite = numeric_cells(lines).withColumn("v", _finite(F.col("value"))).where(F.col("v").isNotNull())
    per = finite.groupBy("column_index").agg(F.percentile_approx("v", qs, accuracy).alias("_v"))
    return per.select("column_index", F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value")))).select(
        "column_index", F.col("q").cast("double"), F.col("value").cast("double")
    )


def column_ranges(lines: DataFrame) -> DataFrame:
    """``column_index, low, high``: the range of each column's finite values (NULL where it has none)."""
    v = _finite(F.col("value"))
    return numeric_cells(lines).groupBy("column_index").agg(F.min(v).alias("low"), F.max(v).alias("high"))


def scaled_numeric_rows(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """``file_name, line_no, scaled``: the fields of each good line, moved from their column's range to 0 to 1.

    A column of one value becomes 0. NaN and infinities stay as they are. ``ranges`` may come from other files (see
    :func:`column_ranges`): values beyond it then fall outside 0 to 1, and a column that it does not know, or knows no
    finite value of, is NULL. Its rows are as many as the widest line has fields, so all of them go with the plan.
    """
    known = ranges.agg(F.array_sort(F.collect_list(F.struct("column_index", "low", "high")))).scalar()

    def scale(x, i):
        low, high = F.get("ranges", i)["low"], F.get("ranges", i)["high"]
        size = high - low
        # The width of a column from -1e308 to 1e308 is no finite double, but half of it is.
        inside = F.when(size == float("inf"), (x / 2 - low / 2) / (high / 2 - low / 2)).otherwise(F.try_divide(x - low, size))
        return F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).when(low == high, F.when(x == low, 0.0).otherwise(x - low)).otherwise(inside)

    rows = good_rows(lines).select("file_name", "line_no", "values", known.alias("ranges"))
    return rows.select("file_name", "line_no", F.transform("values", scale).alias("scaled"))


def validate_numeric_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Bad lines with their reason; ``strict=True`` fails the job on any bad line."""
    bad = bad_numeric_lines(lines)
    if strict:
        message = F.concat(F.lit("bad numeric line "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"), F.lit(")"))
        bad = bad.withColumn("reason", F.raise_error(message).cast("string"))
    return bad


# Jobs over a data folder ---------------------------------------------------------


def column_min_max_double_job(spark, data_dir):
    return column_min_max(numeric_lines(spark, data_dir)).select(
        F.col("column_index").cast("int"), F.col("min_value").cast("double"), F.col("max_value").cast("double")
    )


def column_min_max_float_job(spark, data_dir):
    return column_min_max(numeric_lines(spark, data_dir), precision="float").select(
        F.col("column_index").cast("int"), F.col("min_value").cast("float"), F.col("max_value").cast("float")
    )


def column_min_max_legacy_job(spark, data_dir):
    return column_min_max_legacy(numeric_lines(spark, data_dir))


def column_extremes_long_job(spark, data_dir):
    return column_extremes_long(column_min_max(numeric_lines(spark, data_dir)))


def numeric_cells_job(spark, data_dir):
    return numeric_cells(numeric_lines(spark, data_dir)).drop("value_text")


def validate_numeric_lines_job(spark, data_dir):
    return validate_numeric_lines(numeric_lines(spark, data_dir))


def scaled_numeric_rows_job(spark, data_dir):
    """Save the ranges of the stored lines, then scale the lines by the saved ranges."""
    lines, path = numeric_lines(spark, data_dir), scratch_path(spark, "column_ranges")
    column_ranges(lines).write.parquet(path)
    return scaled_numeric_rows(lines, spark.read.parquet(path))


def numeric_column_summary_job(spark, data_dir):
    return numeric_column_summary(numeric_lines(spark, data_dir))


def numeric_column_correlation_job(spark, data_dir):
    return numeric_column_correlation(numeric_lines(spark, data_dir))


def numeric_row_width_histogram_job(spark, data_dir):
    return numeric_row_width_histogram(numeric_lines(spark, data_dir))


def approx_numeric_column_quantiles_job(spark, data_dir):
    return approx_numeric_column_quantiles(numeric_lines(spark, data_dir))
