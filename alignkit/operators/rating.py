"""Bradley-Terry ratings from pairwise win counts.

The pairwise table has one row per compared pair of players, so it is bounded
by the square of the number of players, never by the data volume. It is split
by connected component of the comparison graph and each component is fitted
in its own task with the minorization-maximization updates of Hunter (2004):
``s_i <- W_i / sum_j n_ij / (s_i + s_j)``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.operators.graph import connected_components
from alignkit.session import checkpoint_root, ship_package

RATING_SCHEMA = "player long, wins long, comparisons long, rating double"


def _fit_component(pdf: pd.DataFrame, prior: float, tol: float, max_iter: int) -> pd.DataFrame:
    players = np.unique(np.concatenate([pdf["a"].to_numpy(), pdf["b"].to_numpy()]))
    index = {p: k for k, p in enumerate(players)}
    n = len(players)
    wins = np.zeros((n, n))
    for a, b, wa, wb in pdf[["a", "b", "wins_a", "wins_b"]].itertuples(index=False):
        ia, ib = index[a], index[b]
        wins[ia, ib] += wa + prior
        wins[ib, ia] += wb + prior
    games = wins + wins.T
    total_wins = wins.sum(axis=1)
    s = np.ones(n)
    for _ in range(max_iter):
        denom = (games / (s[:, None] + s[None, :])).sum(axis=1)
        new = np.where(denom > 0, total_wins / np.where(denom > 0, denom, 1.0), s)
        new = new / np.exp(np.mean(np.log(new)))
        done = np.max(np.abs(new - s)) < tol
        s = new
        if done:
            break
    real = np.zeros((n, n))
    for a, b, wa, wb in pdf[["a", "b", "wins_a", "wins_b"]].itertuples(index=False):
        real[index[a], index[b]] += wa
        real[index[b], index[a]] += wb
    return pd.DataFrame(
        {
            "player": players.astype("int64"),
            "wins": real.sum(axis=1).astype("int64"),
            "comparisons": (real + real.T).sum(axis=1).astype("int64"),
            "rating": s,
        }
    )


def bradley_terry(
    pairs: DataFrame, prior: float = 0.5, tol: float = 1e-12, max_iter: int = 10_000
) -> DataFrame:
    """Fit ratings from ``a, b, wins_a, wins_b`` (one row per compared pair, a < b).

    Every pair also gets ``prior`` virtual wins each way. Ratings are scaled to
    a geometric mean of 1 within each connected component.
    """
    ship_package(pairs.sparkSession)
    checkpoint_root(pairs.sparkSession)
    # The pair table feeds three branches; store it once (one row per compared pair).
    pairs = pairs.checkpoint(eager=True)
    vertices = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
    comps = connected_components(vertices, pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    tagged = pairs.join(comps.select(F.col("id").alias("a"), "component"), "a")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_component(pdf, prior, tol, max_iter)

    return tagged.groupBy("component").applyInPandas(fit, RATING_SCHEMA)
