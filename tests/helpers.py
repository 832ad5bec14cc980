import datetime
import decimal
import math


def norm(value):
    """A comparable form of a result value: floats to 6 decimals, money to cents."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) if abs(value) < 1e6 else float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return round(float(value), 2)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def make_df(spark, rows_, schema):
    return spark.createDataFrame(rows_, schema)
