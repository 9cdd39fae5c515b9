"""Recommend titles from the ratings that users gave.

A rating is explained by the mean, by how kindly the user rates, by how well the title is
liked, and by latent factors of both that alternating least squares learns from what is left.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import materialize, with_position

FACTORS = 8
SHRINK = 10.0  # ratings that weigh as much as the assumption of an average user or title
BLOCK_ROWS = 4096
USERS_AT_ONCE = 256
TRIAL = "pmod(userId + movieId, 10) = 0"


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per user and title: the latest, of equally late ones the highest. Rows with a
    null or NaN are left out."""
    return (ratings.select("userId", "movieId", "timestamp", "rating").na.drop()
            .groupBy("userId", "movieId").agg(F.max(F.struct("timestamp", "rating")).getField("rating").cast("double").alias("rating")))


def learn_taste(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users and titles with a ``taste`` vector each; the dot product of two vectors is the
    predicted rating. ``ratings`` has ``userId, user, movieId, title, rating``, where ``user``
    and ``title`` are small whole numbers for the two ids."""
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    shrunk = lambda rest: F.sum(rest) / (F.count(F.lit(1)) + SHRINK)
    liked = materialize(ratings.groupBy("movieId", "title").agg(shrunk(F.col("rating") - mean).alias("liked")))
    with_titles = ratings.join(liked.select("movieId", "liked"), "movieId")
    kind = materialize(with_titles.groupBy("userId", "user").agg(shrunk(F.col("rating") - mean - F.col("liked")).alias("kind")))
    rest = materialize(with_titles.join(kind.select("userId", "kind"), "userId")
                       .select("user", "title", (F.col("rating") - mean - F.col("liked") - F.col("kind")).cast("float").alias("rest")))
    if rest.isEmpty():
        factors = lambda own: own.select(F.lit(0).alias("id"), F.array(F.lit(0.0)).alias("features"))
        users, titles = factors(kind), factors(liked)
    else:
        model = ALS(rank=FACTORS, maxIter=5, regParam=0.3, userCol="user", itemCol="title", ratingCol="rest", seed=7).fit(rest)
        users, titles = model.userFactors, model.itemFactors
    taste = lambda *ends: F.concat(F.array(*ends), F.col("features").cast("array<double>"))
    return (kind.join(users, F.col("user") == F.col("id")).select("userId", taste(F.col("kind") + mean, F.lit(1.0)).alias("taste")),
            liked.join(titles, F.col("title") == F.col("id")).select("movieId", "title", taste(F.lit(1.0), F.col("liked")).alias("taste")))


def held_out_error(ratings: DataFrame) -> DataFrame:
    """``error`` of a model that never saw a tenth of the ratings, measured on those whose user
    and title it knows, beside ``error_of_mean``, that of always predicting the mean."""
    known = ratings.where(f"NOT {TRIAL}")
    users, titles = learn_taste(known)
    tried = (ratings.where(TRIAL).join(users, "userId").join(titles.select("movieId", F.col("taste").alias("other")), "movieId")
             .withColumn("guess", F.aggregate(F.zip_with("taste", "other", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)))
    mean = known.agg(F.avg("rating")).first()[0]
    off = lambda guess: F.sqrt(F.avg(F.pow(F.col("rating") - guess, F.lit(2))))
    return tried.agg(off(F.col("guess")).alias("error"), off(F.lit(mean).cast("double")).alias("error_of_mean"), F.count(F.lit(1)).alias("ratings"))


def best_open_titles(users: DataFrame, titles: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """``userId, rank, movieId, predicted_rating``: each user's ``k`` best titles that ``rated``
    (``userId, title``) doesn't hold, ties by title id.

    Users and titles meet in cells of bounded size. With a user travel only the titles of the
    cell that the user has rated."""
    last = titles.agg(F.max("title")).first()[0] or 0
    groups, blocks = math.ceil(users.count() / BLOCK_ROWS) or 1, math.ceil((last + 1) / BLOCK_ROWS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = F.pmod("title", F.lit(blocks)).cast("int").alias("block")
    seen = rated.select("userId", "title", block).groupBy("userId", "block").agg(F.collect_set("title").alias("seen"))
    asked = (users.withColumn("block", every(blocks)).join(seen, ["userId", "block"], "left")
             .withColumn("users", F.pmod(F.xxhash64("userId"), F.lit(groups)).cast("int")))
    offered = titles.select("*", block).withColumn("users", every(groups))

    def choose(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"userId": [], "movieId": [], "predicted_rating": []})]
        if len(own) and len(other):
            ids, table = other["movieId"].to_numpy(), np.stack(other["taste"].to_list())
            place = pd.Series(np.arange(len(other)), index=other["title"])
            for at in range(0, len(own), USERS_AT_ONCE):
                some = own.iloc[at:at + USERS_AT_ONCE]
                scores = np.stack(some["taste"].to_list()) @ table.T
                for row, titles_seen in zip(scores, some["seen"]):
                    if titles_seen is not None:
                        row[place.reindex(titles_seen).dropna().astype(int)] = -np.inf
                least = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
                user, title = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
                found.append(pd.DataFrame({"userId": some["userId"].to_numpy()[user], "movieId": ids[title], "predicted_rating": scores[user, title]}))
        return pd.concat(found[1:] or found)

    best = asked.groupBy("users", "block").cogroup(offered.groupBy("users", "block")).applyInPandas(
        choose, "userId long, movieId long, predicted_rating double")
    order = Window.partitionBy("userId").orderBy(F.desc("predicted_rating"), "movieId")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("userId", "rank", "movieId", "predicted_rating")


def recommended_titles(ratings: DataFrame, titles: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """The ``k`` unrated titles that each user should like best, and the held-out error of the
    model. Only titles listed in ``titles`` that somebody has rated are recommended."""
    latest = materialize(latest_ratings(ratings))
    number = lambda column, name: with_position(latest.select(column).distinct(), [F.col(column)], name).withColumn(name, F.col(name).cast("int"))
    numbered = materialize(latest.join(number("userId", "user"), "userId").join(number("movieId", "title"), "movieId"))
    errors = materialize(held_out_error(numbered))
    users, rated_titles = map(materialize, learn_taste(numbered))
    offered = rated_titles.join(titles.select("movieId").distinct(), "movieId", "left_semi")
    return best_open_titles(users, offered, numbered, k), errors
