"""How sure the priciest market of each product is, by resampling its sales lines.

A resample draws as many lines as the product has, with replacement. Its lines are numbered by country and cut into
blocks of bounded size, which tasks share also for a hot product. How many of a resample's draws fall into a block
follows from halving the product's blocks again and again, each time by a binomial draw that every task repeats from the
same seed. So the blocks need no word of each other, and together they hold exactly as many draws as the product has lines.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.grouped import top_by_group
from tallyframe.operators.ranks import rank_within
from tallyframe.plans.landed_sales import avg_price_by_country_product, landed

# Ship this module's code with the UDF, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Resamples per product: a share of them is off by 0.016 or less (one standard deviation).
RESAMPLES = 1000

BLOCK_LINES = 1 << 14
_DRAWS = 1 << 21


def block_draws(lines: int, block: int, resamples: int, seed: int, size: int = BLOCK_LINES) -> np.ndarray:
    """How many of the ``lines`` draws of each resample fall into ``block``; over all blocks they add up to ``lines``."""
    draws = np.full(resamples, lines)
    low, high = 0, -(-lines // size)
    while high - low > 1:
        middle = (low + high) // 2
        share = (middle - low) * size / (min(high * size, lines) - low * size)
        left = np.random.default_rng([seed, low, high]).binomial(draws, share)
        if block < middle:
            draws, high = left, middle
        else:
            draws, low = draws - left, middle
    return draws


def priciest_market_confidence(loaded: DataFrame, resamples: int = RESAMPLES, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``product, country, avg_price, confidence`` for every pair with a line that has both revenue and quantity.

    ``confidence`` is the share of resamples in which the country has the highest average price (ties: the smallest
    country). The same lines always give the same result. Lines without a product or a country are left out.
    """
    counted = loaded.select("product", "country", "revenue", "quantity").dropna()
    ranked = rank_within(counted, ["product"], ["country", "revenue", "quantity"])
    # Whole cents and whole quantities add up exactly, so equal prices stay equal.
    lines = ranked.select(
        "product", "country", (F.col("revenue") * 100).cast("double").alias("cents"), "quantity", F.col("_rank").alias("place"), F.col("_n").alias("lines"),
        F.floor((F.col("_rank") - 1) / block_lines).alias("block"))

    def resample(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        product, block = rows["product"].iloc[0], int(rows["block"].iloc[0])
        seed = zlib.crc32(product.encode())
        draws = block_draws(int(rows["lines"].iloc[0]), block, resamples, seed, block_lines)
        codes, countries = pd.factorize(rows["country"])
        cents, quantity = rows["cents"].to_numpy(), rows["quantity"].to_numpy()
        random = np.random.default_rng([seed, block])
        step = max(1, _DRAWS // len(rows))
        found = []
        for first in range(0, resamples, step):
            own = draws[first : first + step]
            drawn = random.integers(0, len(rows), own.sum())
            cell = np.repeat(np.arange(len(own)) * len(countries), own) + codes[drawn]
            sums = [np.bincount(cell, values, len(own) * len(countries)) for values in (None, cents[drawn], quantity[drawn])]
            some = np.flatnonzero(sums[0])
            found.append(pd.DataFrame({"product": product, "country": countries[some % len(countries)], "resample": first + some // len(countries), "cents": sums[1][some], "quantity": sums[2][some]}))
        return pd.concat(found)

    sums = lines.groupBy("product", "block").applyInPandas(resample, "product string, country string, resample int, cents double, quantity double")
    prices = sums.groupBy("product", "resample", "country").agg(F.try_divide(F.sum("cents"), F.sum("quantity")).alias("price"))
    wins = top_by_group(prices, ["product", "resample"], "price", "country").where("country is not null")
    shares = wins.groupBy("product", "country").agg((F.count(F.lit(1)) / resamples).alias("confidence"))
    return avg_price_by_country_product(counted).join(shares, ["product", "country"], "left").select(
        "product", "country", "avg_price", F.coalesce("confidence", F.lit(0.0)).alias("confidence"))


def priciest_market_confidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return priciest_market_confidence(landed(spark, data_dir, "country", "product", "revenue", "quantity"))
