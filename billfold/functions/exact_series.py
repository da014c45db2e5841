"""Per-series sigma clipping and binary segmentation, implemented as Arrow UDFs.

Both algorithms must detect exact ties between sums of squares, which exceed Spark's maximum decimal precision.
Decimals are therefore processed as unscaled, arbitrary-precision Python integers, and results are unscaled too.
"""

import math
import sys
from collections.abc import Callable
from functools import partial
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CLIP_RESULT_TYPE = pa.struct(
    [
        ("rounds", pa.int32()),
        ("kept_days", pa.int32()),
        ("removed_days", pa.int32()),
        ("baseline", pa.float64()),
        ("spread", pa.float64()),
        ("removed_amount", pa.float64()),
    ]
)
_SEGMENTS_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("mean", pa.float64())])
)


def clip_outliers(series: Column, deviations: int) -> Column:
    """Remove values more than `deviations` population standard deviations from the mean, until convergence."""
    return _apply_per_series(
        series, partial(_clip, deviations=deviations), _CLIP_RESULT_TYPE
    )


def segment_series(series: Column, min_points: int, min_gain_percent: int) -> Column:
    """Apply binary segmentation and return each segment's (start, stop, mean) in order. `stop` is exclusive."""
    return _apply_per_series(
        series,
        partial(_binary_segmentation, min_points=min_points, percent=min_gain_percent),
        _SEGMENTS_TYPE,
    )


def _apply_per_series(
    series: Column, func: Callable[[list[int]], object], result_type: pa.DataType
) -> Column:
    @arrow_udf(from_arrow_type(result_type))
    def process_batch(batch: pa.Array) -> pa.Array:
        unscaled = batch.values.view(pa.decimal128(38, 0)).cast(pa.string()).to_pylist()
        bounds = pairwise(batch.offsets.to_pylist())
        return pa.array(
            [func(list(map(int, unscaled[start:stop]))) for start, stop in bounds],
            result_type,
        )

    return process_batch(series)


def _scaled_sum_of_squares(values: list[int]) -> int:
    """Return the sum of squared deviations from the mean, multiplied by the number of values."""
    return len(values) * sum(value * value for value in values) - sum(values) ** 2


def _clip(
    values: list[int], deviations: int
) -> tuple[int, int, int, float, float, float]:
    remaining, iterations = values, 0
    while True:
        count, total, scaled_variance = (
            len(remaining),
            sum(remaining),
            _scaled_sum_of_squares(remaining),
        )
        threshold = math.isqrt(deviations**2 * scaled_variance)
        inliers = [
            value for value in remaining if abs(count * value - total) <= threshold
        ]
        if len(inliers) == count:
            stddev = math.sqrt(scaled_variance) / count
            removed_amount = float(sum(values) - total)
            return (
                iterations,
                count,
                len(values) - count,
                total / count,
                stddev,
                removed_amount,
            )
        remaining, iterations = inliers, iterations + 1


def _binary_segmentation(
    values: list[int], min_points: int, percent: int
) -> list[tuple[int, int, float]]:
    prefix_sums = [0, *accumulate(values)]
    min_gain = (_scaled_sum_of_squares(values) * percent, len(values) * 100)
    segments, stack = [], [(0, len(values))]
    while stack:
        start, stop = stack.pop()
        split = _find_best_split(prefix_sums, start, stop, min_points, min_gain)
        if split is None:
            segments.append(
                (start, stop, (prefix_sums[stop] - prefix_sums[start]) / (stop - start))
            )
        else:
            stack += [(split, stop), (start, split)]
    return segments


def _find_best_split(
    prefix_sums: list[int],
    start: int,
    stop: int,
    min_points: int,
    min_gain: tuple[int, int],
) -> int | None:
    """Return the first split with the highest gain if it exceeds `min_gain` (numerator, denominator), else None."""
    best_split = None
    size = stop - start
    total = prefix_sums[stop] - prefix_sums[start]
    for n_left in range(min_points, size - min_points + 1):
        gain = (
            size * (prefix_sums[start + n_left] - prefix_sums[start]) - n_left * total
        ) ** 2, size * n_left * (size - n_left)
        if gain[0] * min_gain[1] > min_gain[0] * gain[1]:
            best_split, min_gain = start + n_left, gain
    return best_split
