"""Placing users in a fitted factor model from their ratings, without refitting it.

With the movies' factors fixed, a user's best vector solves a small linear system. Its sums over the
user's ratings are grouped aggregates, so a long history is added up where it lies; only the
finished system of each user reaches Python.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def user_vectors(ratings: DataFrame, item_factors: DataFrame, rank: int, reg: float = 0.1) -> DataFrame:
    """``id, features``: for each user the ``x`` that minimises ``sum((rating - x.y)^2) + reg * n * |x|^2``.

    ``ratings`` holds ``user_id, movie_id, rating``, all of which count, repeated ones too; those of
    movies without factors ``y`` are left out. Users without any other rating get no row.
    """
    y = [F.col("features")[i].cast("double") for i in range(rank)]
    products = [F.sum(y[i] * y[j]) for i in range(rank) for j in range(i, rank)]
    sums = (ratings.join(item_factors.select(F.col("id").alias("movie_id"), "features"), "movie_id")
            .groupBy(F.col("user_id").alias("id"))
            .agg(F.count("*").alias("n"), F.array(*products).alias("products"),
                 F.array(*(F.sum(F.col("rating") * f) for f in y)).alias("weighted")))
    upper = np.triu_indices(rank)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for users in batches:
            if users.empty:
                continue
            system = np.zeros((len(users), rank, rank))
            system[:, upper[0], upper[1]] = system[:, upper[1], upper[0]] = np.vstack(users["products"])
            system += reg * users["n"].to_numpy()[:, None, None] * np.eye(rank)
            found = np.linalg.solve(system, np.vstack(users["weighted"])[:, :, None])[:, :, 0]
            yield pd.DataFrame({"id": users["id"], "features": list(found)})

    return sums.mapInPandas(solve, "id bigint, features array<double>")
