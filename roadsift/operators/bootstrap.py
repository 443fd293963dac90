"""Bootstrap over groups of rows, with all resamples in one pass over the data."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this small module to Python workers by value, so it runs even where the package itself is
# not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_AT_ONCE = 2048


def resampled_sums(groups: DataFrame, key: str, cols: Sequence[str], resamples: int = 1000,
                   seed: int = 0) -> DataFrame:
    """(resample, and the sum of each count column) for ``resamples`` bootstrap resamples.

    ``groups`` has one row for each unit that is drawn as a whole. Drawing n of n units with
    replacement takes each a nearly Poisson number of times. That number comes from the unit's key, so
    no unit has to know the others and the result does not depend on partitioning. A task adds up its
    units for all resamples at once and passes on one row for each.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((resamples, len(cols)))
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS_AT_ONCE):
                batch = whole.slice(at, _ROWS_AT_ONCE)
                counts = np.column_stack([batch.column(i + 1).to_numpy(zero_copy_only=False)
                                          for i in range(len(cols))]).astype(float)
                drawn = np.stack([np.random.default_rng(k).poisson(1.0, resamples)
                                  for k in batch.column(0).to_numpy().astype(np.uint64)])
                total += drawn.T.astype(float) @ counts
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(resamples, dtype=np.int32)),
             *(pa.array(column.astype(np.int64)) for column in total.T)], names=["resample", *cols])

    hashed = groups.select(F.xxhash64(F.lit(seed), key).alias("key"), *cols)
    sums = hashed.mapInArrow(summed, ", ".join(["resample int", *(f"`{c}` long" for c in cols)]))
    return sums.groupBy("resample").agg(*[F.sum(c).alias(c) for c in cols])
