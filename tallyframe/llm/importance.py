"""Resample a raw corpus towards trusted text: importance weights and Gumbel top-k."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.ngram_ratio import buckets
from tallyframe.llm.sharding import find_boundaries
from tallyframe.llm.staging import stored
from tallyframe.llm.text_batches import slices, word_bounds


def resample(docs: DataFrame, ratio: np.ndarray, share: float, *, seed: int = 11, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``share`` of the rows without replacement, each in proportion to its importance weight.

    A row's weight is the probability of its n-grams in trusted text over that in the raw corpus (``ratio`` holds the
    logs by bucket). Adding Gumbel noise to the log weights and taking the largest is such a draw. The noise comes from
    the row id and ``seed``, so a draw can be repeated. Column ``text`` is replaced by ``log_weight`` and ``draw``, the
    noisy weight. A text without words has log weight 0; rows with equal draws, such as repeated rows, are drawn together;
    an empty table gives no rows. Input columns with the new names are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "log_weight", "draw")]

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        found = []
        for first, end, data, offsets in slices(texts):
            bucket, row = buckets(data, *word_bounds(data, offsets))
            found.append(np.bincount(row, ratio[bucket], end - first))
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 11) + 0.5) / float(1 << 53)
    weighed = docs.select(*kept, log_weight(text).alias("log_weight"))
    weighed = stored(weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    # Draws as whole numbers in the same order, for counting.
    key = ((F.least(F.greatest("draw", F.lit(-1e9)), F.lit(1e9)) + 1e9) * (1 << 31)).cast("long")
    cut = find_boundaries(weighed.select(key.alias("key"), F.lit(1).cast("long").alias("size")), [1 - share])[0]
    return weighed.where(key >= cut.key)
