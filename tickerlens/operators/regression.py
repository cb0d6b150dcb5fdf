"""Least-squares test of whether tone and attention foretell a stock's next return.

All observations are reduced to sums of products per date in one aggregation. What
reaches the driver is one row per day of the calendar, however many stocks there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms in their order, as expressions over the daily signal table. A missing tone is the neutral 2.
TERMS = {
    "const": "1D",
    "post_sentiment": "coalesce(post_sentiment, 2D)",
    "headline_sentiment": "coalesce(headline_sentiment, 2D)",
    "posts": "ln(1D + coalesce(post_count, 0))",
    "headlines": "ln(1D + coalesce(headline_count, 0))",
    "ret": "ret",
}
RESULT = "term STRING, n BIGINT, coefficient DOUBLE, std_error DOUBLE, t DOUBLE"


def clustered_fit(products: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and their standard errors, which allow for rows of one group moving together.

    Per group, ``products`` holds the sums of ``x x'`` and ``targets`` those of ``x y``. None if the
    fit is not unique.
    """
    total = products.sum(0)
    scale = np.sqrt(np.diagonal(total))
    if not scale.all() or np.linalg.matrix_rank(total / np.outer(scale, scale), tol=1e-10, hermitian=True) < len(total):
        return None
    inverse = np.linalg.inv(total / np.outer(scale, scale)) / np.outer(scale, scale)
    fitted = inverse @ targets.sum(0)
    rest = targets - products @ fitted
    # What only rounding leaves of a group's sum is no residual.
    rest[np.abs(rest) <= 1e-12 * (np.abs(targets) + np.abs(products) @ np.abs(fitted))] = 0
    return fitted, np.sqrt(np.diagonal(inverse @ (rest.T @ rest) @ inverse))


def sentiment_effect(signals: DataFrame, gains: DataFrame) -> DataFrame:
    """One row per term of the fit of next-day gains, less the day's mean gain, on today's signals.

    ``signals``: the daily signal table; ``gains``: ``ticker, date, gain`` where today's and the next
    business day's price are observed. Days without a return are left out. ``n`` counts observations;
    the rest is NULL if the fit is not unique, and ``t`` also if nothing is left to explain.
    """
    names = list(TERMS)
    x = signals.where(F.col("ret").isNotNull()).join(gains, ["ticker", "date"]).select("date", "gain", *[F.expr(e).alias(f"x_{k}") for k, e in TERMS.items()])
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    column = [F.col(f"x_{k}") for k in names]
    days = (x.groupBy("date").agg(*[F.sum(column[i] * column[j]) for i, j in pairs], *[F.sum(c * F.col("gain")) for c in column])
            .drop("date").toPandas().to_numpy(float))
    products = np.zeros((len(days), len(names), len(names)))
    for k, (i, j) in enumerate(pairs):
        products[:, i, j] = products[:, j, i] = days[:, k]
    counts, with_gain = products[:, 0, 0], days[:, len(pairs):]
    fit = clustered_fit(products, with_gain - products[:, 0] * (with_gain[:, :1] / counts[:, None]))
    n = int(counts.sum())
    rows = [(k, n, None, None, None) for k in names] if fit is None else [
        (k, n, float(b), float(e), float(b / e) if e else None) for k, b, e in zip(names, *fit)]
    return signals.sparkSession.createDataFrame(rows, RESULT)
