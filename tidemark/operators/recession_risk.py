"""Probability of a recession twelve months ahead, from a logistic regression on the dashboard."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

MONTHS_AHEAD = 12
PREDICTORS = ("yield_spread_10y2y", "fed_funds_rate")
# Weight of the squared coefficients, which keeps them finite when the outcomes can be separated.
PENALTY = 0.005
TOLERANCE = 1e-13
MAX_STEPS = 100


def _line(weights, columns: list[str]) -> Column:
    total = F.lit(float(weights[0]))
    for weight, column in zip(weights[1:], columns):
        total = total + F.lit(float(weight)) * F.col(column)
    return total


def fit_logistic(rows: DataFrame, outcome: str, columns: list[str], penalty: float = PENALTY) -> np.ndarray:
    """Constant and coefficients that minimise the mean log loss plus ``penalty`` times the squared coefficients.

    Each Newton step needs only sums over the rows, which Spark computes; a handful of
    numbers reach the driver.  A step that does not lower the loss is halved.  Both
    outcomes must occur.
    """
    terms = [F.lit(1.0), *map(F.col, columns)]
    size = len(terms)
    ridge = np.diag([0.0] + [2 * penalty] * len(columns))
    y = F.col(outcome).cast("double")

    def look(weights):
        """Loss, slope and curvature at ``weights``."""
        z = _line(weights, columns)
        p = 1 / (1 + F.exp(-z))
        # ln(1 + e^z) - yz, written so that a large z does not overflow.
        loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - y * z
        sums = [F.avg(loss), *[F.avg((p - y) * t) for t in terms], *[F.avg(p * (1 - p) * terms[i] * terms[j]) for i in range(size) for j in range(size)]]
        found = np.array(rows.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first(), dtype=float)
        return (found[0] + penalty * weights[1:] @ weights[1:], found[1:size + 1] + ridge @ weights,
                found[size + 1:].reshape(size, size) + ridge)

    weights = np.zeros(size)
    loss, slope, curve = look(weights)
    for _ in range(MAX_STEPS):
        step = np.linalg.lstsq(curve, slope, rcond=None)[0]
        if np.abs(step).max() < TOLERANCE * (1 + np.abs(weights).max()):
            break
        after = look(weights - step)
        while after[0] > loss + 1e-15 and np.abs(step).max() > TOLERANCE:
            step = step / 2
            after = look(weights - step)
        weights, (loss, slope, curve) = weights - step, after
    return weights


def recession_risk(board: DataFrame) -> DataFrame:
    """``probability`` of a recession twelve months after each dashboard row that has a yield spread and a policy rate.

    ``recession_ahead`` is what came: NULL where the dashboard has no row dated twelve
    months later.  Rows with an outcome train the model, on predictors scaled by their
    mean and standard deviation; without both outcomes there is no probability.
    """
    board = cut_lineage(board.select("observation_date", "in_recession", *PREDICTORS))
    ahead = board.select(F.col("observation_date").alias("later"), F.col("in_recession").alias("recession_ahead"))
    rows = (board.where(" AND ".join(f"{c} IS NOT NULL" for c in PREDICTORS))
            .join(ahead, F.add_months("observation_date", MONTHS_AHEAD) == F.col("later"), "left"))
    known = rows.where("recession_ahead IS NOT NULL")
    stats = known.agg(F.count_distinct("recession_ahead"), *[f(c) for c in PREDICTORS for f in (F.avg, F.stddev_samp)]).first()
    if stats[0] < 2:
        return rows.select("observation_date", "recession_ahead", F.lit(None).cast("double").alias("probability"))
    scaled = [((F.col(c) - mean) / spread if spread else F.lit(0.0)).alias(c) for c, mean, spread in zip(PREDICTORS, stats[1::2], stats[2::2])]
    rows = cut_lineage(rows.select("observation_date", "recession_ahead", *scaled))
    weights = fit_logistic(rows.where("recession_ahead IS NOT NULL"), "recession_ahead", list(PREDICTORS))
    return rows.select("observation_date", "recession_ahead", (1 / (1 + F.exp(-_line(weights, list(PREDICTORS))))).alias("probability"))
