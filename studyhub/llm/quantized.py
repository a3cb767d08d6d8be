"""Vectors as whole numbers, so that products and distances are exact and don't depend on the order of sums."""

import numpy as np
from pyspark.sql import functions as F

SCALE = 256
LARGEST_SQUARE = float(1 << 60)


def usable_vector(vector):
    """True for vectors of finite values whose products and squared distances, once whole numbers, fit a long."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(F.abs(x.cast("double")) * SCALE + 1, F.lit(2.0)))
    return F.coalesce(vector.isNotNull() & finite & (square < LARGEST_SQUARE), F.lit(False))


def quantized(vector):
    """floor(256 * x) of every component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def whole_matrix(column, dims=-1):
    """An Arrow column of equally long lists of whole numbers as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), dims if len(column) == 0 else -1)
