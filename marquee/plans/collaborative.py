"""Collaborative-filtering jobs over a folder of stored tables."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.scoring import rmse
from marquee.operators import catalog, content, evaluation
from marquee.operators import collaborative as cf
from marquee.operators import ratings as ops
from marquee.operators.ranking import top_k_per_group
from marquee.sources import files, sinks
from marquee.sources.tables import job_dir, read_table

PREDICTION_COLUMNS = ("request_id", "user_id", "movie_id", "prediction")


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return ops.valid_ratings(read_table(spark, folder, "user_ratings"))


def _with_new(spark: SparkSession, folder: str) -> DataFrame:
    return cf.training_rows(read_table(spark, folder, "user_ratings"),
                            read_table(spark, folder, "new_ratings"))


def _part(tagged: DataFrame, name: str) -> DataFrame:
    return tagged.where(F.col("part") == name).drop("part")


def _write_factors(model, out: str) -> DataFrame:
    """User and movie factors, written as the tables ``kind=user`` and ``kind=movie``."""
    factors = cf.factor_table(model)
    factors.write.partitionBy("kind").parquet(out)
    return factors.sparkSession.read.parquet(out).select("kind", "id", "features")


def train_als_model(spark: SparkSession, folder: str, rank: int = 8,
                    blocks_per_side: int = cf.BLOCKS) -> DataFrame:
    """Fit on all valid ratings; user and movie factors are written and returned."""
    model = cf.fit(_valid(spark, folder), rank, blocks_per_side=blocks_per_side)
    return _write_factors(model, f"{job_dir(spark, 'factors', folder)}/factors")


def retrain_with_new_ratings(spark: SparkSession, folder: str, rank: int = 8,
                             blocks_per_side: int = cf.BLOCKS) -> DataFrame:
    """Refit from scratch on valid ratings plus every non-NULL new rating."""
    model = cf.fit(_with_new(spark, folder), rank, blocks_per_side=blocks_per_side)
    return _write_factors(model, f"{job_dir(spark, 'factors-with-new', folder)}/factors")


def holdout_predictions(spark: SparkSession, folder: str, rank: int = 4,
                        blocks_per_side: int = cf.BLOCKS) -> DataFrame:
    """Validation rows of the 6:2:2 split scored by a model fitted on its training part."""
    tagged = evaluation.three_way(_valid(spark, folder)).persist()
    model = cf.fit(_part(tagged, "train"), rank, blocks_per_side=blocks_per_side)
    validation = _part(tagged, "validation")
    scored = cf.predict(model, validation).select("user_id", "movie_id", "rating", "prediction")
    out = job_dir(spark, "holdout", folder)
    result = sinks.write_table(scored, f"{out}/predictions")
    n_dropped = validation.count() - result.count()
    spark.createDataFrame([(n_dropped,)], "n_dropped bigint").write.parquet(f"{out}/dropped")
    tagged.unpersist()
    return result


def rank_selection(spark: SparkSession, folder: str, blocks_per_side: int = cf.BLOCKS) -> DataFrame:
    """Validation error of ranks 4, 8 and 12 on the 6:2:2 split; the best one is marked."""
    tagged = evaluation.three_way(_valid(spark, folder)).persist()
    table, _ = cf.select_rank(spark, _part(tagged, "train"), _part(tagged, "validation"),
                              blocks_per_side=blocks_per_side)
    tagged.unpersist()
    return table


def evaluate_holdout(spark: SparkSession, folder: str, rank: int = 8,
                     blocks_per_side: int = cf.BLOCKS) -> DataFrame:
    """Test error of ``rank`` fitted on the 80% part of the 8:2 split."""
    tagged = evaluation.two_way(_valid(spark, folder))
    model = cf.fit(_part(tagged, "train"), rank, blocks_per_side=blocks_per_side)
    res = cf.holdout(model, _part(tagged, "test")).first()
    return spark.createDataFrame([(rank, float(res["rmse"]), int(res["n_scored"]),
                                   int(res["n_dropped"]))],
                                 "rank int, rmse double, n_scored bigint, n_dropped bigint")


def tune_and_evaluate(spark: SparkSession, folder: str, ranks=cf.RANKS,
                      blocks_per_side: int = cf.BLOCKS) -> DataFrame:
    """Validation error per rank, test error of the best, then its error on the 8:2 split."""
    return tune(spark, _valid(spark, folder), _valid(spark, folder), ranks, blocks_per_side)[0]


def tune(spark: SparkSession, tuning: DataFrame, full: DataFrame,
         ranks=cf.RANKS,
         blocks_per_side: int = cf.BLOCKS) -> tuple[DataFrame, int]:
    """The stage table (``stage, rank, rmse, n_scored, n_dropped``) and the best rank.

    The rank is chosen on the 6:2:2 split of ``tuning``; the best model is tested on
    that split's test part, then refitted on the 80% part of ``full`` and tested on
    the rest.
    """
    tagged = evaluation.three_way(tuning).persist()
    table, models = cf.select_rank(spark, _part(tagged, "train"), _part(tagged, "validation"), ranks,
                                   blocks_per_side=blocks_per_side)
    chosen = table.collect()
    rows = [("validation", r["rank"], r["rmse"], r["n_scored"], r["n_dropped"]) for r in chosen]
    best = next(r["rank"] for r in chosen if r["is_best"])
    test = cf.holdout(models[best], _part(tagged, "test")).first()
    rows.append(("test", best, test["rmse"], test["n_scored"], test["n_dropped"]))
    tagged.unpersist()
    models.clear()    # so that the next fit can free their files
    split = evaluation.two_way(full)
    full_model = cf.fit(_part(split, "train"), best, blocks_per_side=blocks_per_side)
    res = cf.holdout(full_model, _part(split, "test")).first()
    rows.append(("full_test", best, res["rmse"], res["n_scored"], res["n_dropped"]))
    stages = spark.createDataFrame(
        [(s, int(r), float(e), int(n), int(d)) for s, r, e, n, d in rows],
        "stage string, rank int, rmse double, n_scored bigint, n_dropped bigint")
    return stages, best


def holdout_error_by_activity(spark: SparkSession, folder: str, ranks=cf.RANKS,
                              blocks_per_side: int = cf.BLOCKS) -> DataFrame:
    """Test error of the tuned model by how many ratings a user has: where the model is weak."""
    tagged = evaluation.three_way(_valid(spark, folder)).persist()
    table, models = cf.select_rank(spark, _part(tagged, "train"), _part(tagged, "validation"), ranks,
                                   blocks_per_side=blocks_per_side)
    best = table.where("is_best").first()["rank"]
    errors = evaluation.error_by_activity(tagged, cf.predict(models[best], _part(tagged, "test")))
    result = sinks.write_table(
        errors.select("min_ratings", F.lit(best).alias("rank"), "n_users", "n_scored", "n_dropped", "rmse"),
        f"{job_dir(spark, 'error-by-activity', folder)}/errors")
    tagged.unpersist()
    return result


def backtest_by_year(spark: SparkSession, folder: str, rank: int = 8, parallelism: int = 3,
                     blocks_per_side: int = cf.BLOCKS) -> DataFrame:
    """Error of yearly refits: each year's ratings predicted by a model fitted on all earlier years.

    ``mean_rmse`` is the error of the earlier years' mean rating over the same rows. The first year has
    nothing to learn from and gets no row. Up to ``parallelism`` years are fitted at once.
    """
    path = f"{job_dir(spark, 'backtest', folder)}/ratings"
    _valid(spark, folder).withColumn("year", F.year("rated_at")).write.partitionBy("year").parquet(path)
    rows = spark.read.parquet(path)
    totals = rows.groupBy("year").agg(F.count("*").alias("n"), F.sum("rating").alias("s")).orderBy("year").collect()

    def replay(i: int) -> tuple:
        year, n_train = totals[i].year, sum(t.n for t in totals[:i])
        mean = sum(t.s for t in totals[:i]) / n_train
        model = cf.fit(rows.where(F.col("year") < year), rank, blocks_per_side=blocks_per_side)
        error = cf.predict(model, rows.where(F.col("year") == year)).agg(
            F.count("*").alias("n"), rmse(F.col("rating"), F.col("prediction")).alias("model"),
            rmse(F.col("rating"), F.lit(mean)).alias("mean")).first()
        return year, n_train, error.n, totals[i].n - error.n, error.model, error.mean

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        years = list(pool.map(replay, range(1, len(totals))))
    return spark.createDataFrame(years, "year int, n_train bigint, n_scored bigint, n_dropped bigint, "
                                        "rmse double, mean_rmse double")


def _new_users(new: DataFrame) -> DataFrame:
    return new.where(F.col("rating").isNotNull()).select("user_id").distinct()


def _all_rated(ratings: DataFrame, new: DataFrame) -> DataFrame:
    return ratings.select("user_id", "movie_id").unionByName(new.select("user_id", "movie_id"))


def unrated_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Supported movies each user with new ratings has not rated in either table."""
    ratings, new = read_table(spark, folder, "user_ratings"), read_table(spark, folder, "new_ratings")
    supported = cf.support(ratings, read_table(spark, folder, "movies"))
    return cf.unrated_candidates(_new_users(new), supported, _all_rated(ratings, new))


def recommend_new_users(spark: SparkSession, ratings: DataFrame, new: DataFrame,
                        movies: DataFrame, rank: int = 8, k: int = 25,
                        support_days: int | None = None,
                        blocks_per_side: int = cf.BLOCKS) -> tuple[DataFrame, object]:
    """Refit on ratings plus new ratings; recommend to the users with new ratings.

    Support is counted on the log before the new ratings are added, over its last
    ``support_days`` days if given.
    """
    model = cf.fit(cf.training_rows(ratings, new), rank, blocks_per_side=blocks_per_side)
    supported = cf.support(ops.rated_recently(ratings, support_days) if support_days else ratings, movies)
    recs = cf.recommend(model, _new_users(new), supported, _all_rated(ratings, new), k)
    return recs, model


def recommend_for_new_users(spark: SparkSession, folder: str, rank: int = 8,
                            blocks_per_side: int = cf.BLOCKS) -> DataFrame:
    """Top 25 unrated, well-supported movies for each user with new ratings, written."""
    recs, _ = recommend_new_users(spark, read_table(spark, folder, "user_ratings"),
                                  read_table(spark, folder, "new_ratings"),
                                  read_table(spark, folder, "movies"), rank, blocks_per_side=blocks_per_side)
    return sinks.write_table(recs, f"{job_dir(spark, 'recs-new', folder)}/recommendations")


def recommend_with_support_window(spark: SparkSession, folder: str, rank: int = 8,
                                  days: int = 365,
                                  blocks_per_side: int = cf.BLOCKS) -> DataFrame:
    """As ``recommend_for_new_users``, among movies that enough people rated in the last ``days`` days."""
    recs, _ = recommend_new_users(spark, read_table(spark, folder, "user_ratings"),
                                  read_table(spark, folder, "new_ratings"),
                                  read_table(spark, folder, "movies"), rank, support_days=days,
                                  blocks_per_side=blocks_per_side)
    return sinks.write_table(recs.withColumnRenamed("n_ratings", "n_recent"),
                             f"{job_dir(spark, 'recs-recent', folder)}/recommendations")


def recommend_for_all_users(spark: SparkSession, folder: str, rank: int = 8,
                            blocks_per_side: int = cf.BLOCKS) -> DataFrame:
    """Top 25 for every user of the valid log, by a model fitted on that log."""
    ratings = read_table(spark, folder, "user_ratings")
    valid = ops.valid_ratings(ratings)
    model = cf.fit(valid, rank, blocks_per_side=blocks_per_side)
    supported = cf.support(ratings, read_table(spark, folder, "movies"))
    users = valid.select("user_id").distinct()
    recs = cf.recommend(model, users, supported, ratings.select("user_id", "movie_id"))
    return sinks.write_table(recs, f"{job_dir(spark, 'recs-all', folder)}/recommendations")


def evaluate_recommendation_lists(spark: SparkSession, folder: str, rank: int = 8, k: int = 25, like: float = 4.0,
                                  blocks_per_side: int = cf.BLOCKS) -> DataFrame:
    """How well the top ``k`` find movies that users rated ``like`` or more in the held-out fifth.

    The factor model's lists are compared with those of the most-rated movies, over the same
    candidates and users.
    """
    out = job_dir(spark, "list-quality", folder)
    split = evaluation.two_way(_valid(spark, folder))
    train, test = _part(split, "train"), _part(split, "test")
    liked = sinks.write_table(test.where(F.col("rating") >= like).select("user_id", "movie_id").distinct()
                              .join(train.select("user_id"), "user_id", "left_semi"), f"{out}/liked")
    users = liked.select("user_id").distinct()
    supported = sinks.write_table(cf.support(train, read_table(spark, folder, "movies")).dropDuplicates(["movie_id"]),
                                  f"{out}/supported")
    model = cf.fit(train, rank, blocks_per_side=blocks_per_side)
    lists = {"model": cf.recommend(model, users, supported, train, k),
             "most_rated": evaluation.most_rated_lists(users, supported, train, k)}
    rows = [evaluation.list_quality(sinks.write_table(found, f"{out}/{method}"), liked, k)
            .select(F.lit(method).alias("method"), "n_users", "precision", "recall", "ndcg", "n_movies")
            for method, found in lists.items()]
    return rows[0].unionByName(rows[1])


def order_by_prediction(model, found: DataFrame, k: int = 10) -> DataFrame:
    """Rank each request's movies by the rating that its user is predicted to give.

    ``found`` holds ``request_id, user_id, movie_id``; users unknown to the model get no rows.
    """
    return top_k_per_group(cf.predict(model, found), ["request_id"],
                           [F.col("prediction").desc(), F.col("movie_id").asc()], k)


def hybrid_recommendations(spark: SparkSession, folder: str, rank: int = 8,
                           blocks_per_side: int = cf.BLOCKS) -> DataFrame:
    """For each request, the ten unrated movies most like the movie, best predicted rating first, written.

    Metadata decides which movies are listed, the factor model only their order.
    """
    out = job_dir(spark, "hybrid", folder)
    ratings, new = read_table(spark, folder, "user_ratings"), read_table(spark, folder, "new_ratings")
    items = catalog.join_items(read_table(spark, folder, "movie_metadata"), read_table(spark, folder, "movie_credits"))
    vectors = sinks.write_table(content.metadata_vectors(items), f"{out}/vectors")
    supported = cf.support(ratings, read_table(spark, folder, "movies")).dropDuplicates(["movie_id"])
    linked = sinks.write_table(content.item_of_movie(read_table(spark, folder, "movie_links"), items), f"{out}/linked")
    found = sinks.write_table(content.unrated_like(read_table(spark, folder, "score_requests"), supported,
                                                   _all_rated(ratings, new), linked, vectors), f"{out}/found")
    model = cf.fit(cf.training_rows(ratings, new), rank, blocks_per_side=blocks_per_side)
    ranked = order_by_prediction(model, found).join(supported.select("movie_id", "title"), "movie_id")
    return sinks.write_table(ranked.select("request_id", "rank", "movie_id", "title", "similarity", "prediction"),
                             f"{out}/recommendations")


def score_requests(model, requests: DataFrame) -> DataFrame:
    """Predictions for the requested pairs the model can score, exactly as asked."""
    return cf.predict(model, requests.select("request_id", "user_id", "movie_id")).select(
        *PREDICTION_COLUMNS)


def predict_requested_pairs(spark: SparkSession, folder: str, rank: int = 8,
                            blocks_per_side: int = cf.BLOCKS) -> DataFrame:
    """Score every request with a model fitted on valid ratings plus new ratings."""
    training = _with_new(spark, folder)
    model = cf.fit(training, rank, blocks_per_side=blocks_per_side)
    requests = read_table(spark, folder, "score_requests")
    out = job_dir(spark, "requests", folder)
    scored = sinks.write_table(score_requests(model, requests), f"{out}/predictions")
    sinks.write_table(cf.unscorable(training, requests), f"{out}/unscorable")
    total = requests.agg(F.count(F.lit(1)).alias("n_requests"))
    counts = total.withColumn("n_scored", scored.agg(F.count(F.lit(1))).scalar())
    sinks.write_table(counts.withColumn("n_dropped", F.col("n_requests") - F.col("n_scored")), f"{out}/counts")
    return scored


def unscorable_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose user or movie never occurs in the training ratings, with the reason."""
    return cf.unscorable(_with_new(spark, folder), read_table(spark, folder, "score_requests"))


def save_model(spark: SparkSession, folder: str, path: str, rank: int = 8,
               overwrite: bool = False,
               blocks_per_side: int = cf.BLOCKS) -> str:
    """Fit on valid ratings plus new ratings and save the model to ``path``."""
    return sinks.save_model(cf.fit(_with_new(spark, folder), rank, blocks_per_side=blocks_per_side), path, overwrite)


def save_marked(model, base: str) -> str:
    """Save a fitted model in a new folder below ``base``, marked when complete; returns its path."""
    run = f"{base}/{time.time_ns():020d}"
    sinks.save_model(model, f"{run}/als")
    SparkSession.active().range(1).write.parquet(f"{run}/done")
    return f"{run}/als"


def last_saved(spark: SparkSession, base: str) -> str | None:
    """Path of the last complete model below ``base``, of this run or an earlier one."""
    runs = [r for r in files.list_dirs(spark, base) if files.exists(spark, f"{base}/{r}/done/_SUCCESS")]
    return f"{base}/{max(runs)}/als" if runs else None


def save_new_model(spark: SparkSession, folder: str, rank: int = 8, blocks_per_side: int = cf.BLOCKS) -> str:
    """Fit on valid ratings plus new ratings and save the model in a folder of its own; returns its path."""
    return save_marked(cf.fit(_with_new(spark, folder), rank, blocks_per_side=blocks_per_side),
                       job_dir(spark, "model", folder, fresh=False))


def saved_model(spark: SparkSession, folder: str) -> str | None:
    """Path of the model that was saved last for ``folder``."""
    return last_saved(spark, job_dir(spark, "model", folder, fresh=False))


def save_and_reload_model(spark: SparkSession, folder: str, rank: int = 8,
                          blocks_per_side: int = cf.BLOCKS) -> DataFrame:
    """Save a fitted model, load it back from the folder, score the requests with it."""
    save_new_model(spark, folder, rank, blocks_per_side)
    loaded = sinks.load_model(saved_model(spark, folder), spark)
    return score_requests(loaded, read_table(spark, folder, "score_requests"))
