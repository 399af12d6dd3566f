"""Quantile aggregates used in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approximate_quantiles(value: Column | str, accuracy: int = 2000) -> list[Column]:
    """Return one aggregate expression per quantile, all computed from a single mergeable sketch.

    Each estimate is an actual input value, with a relative rank error of at most `1 / accuracy`.
    """
    estimates = percentile_approx(value, list(QUANTILES.values()), accuracy)
    return [estimates[i].alias(name) for i, name in enumerate(QUANTILES)]
