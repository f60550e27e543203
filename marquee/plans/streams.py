"""Streaming jobs over a folder of stored tables.

The tables' files act as the landing folder of each stream; each table is matched by a
pattern, which finds it both as one file and as a folder of part files. Checkpoints and
outputs live in a folder that is stable for the input folder, so calling a job
again resumes from its checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import collaborative as cf
from marquee.operators import ratings as ops
from marquee.sources import files, sinks
from marquee.sources.tables import RATINGS_SCHEMA, content_key, job_dir, read_table
from marquee.plans import collaborative
from marquee.streaming import recommendations as lstream
from marquee.streaming import ratings as rstream
from marquee.streaming import requests as qstream

STATS_SCHEMA = "movie_id bigint, n_ratings bigint, avg_rating double"


def stream_append_new_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the new ratings into the ratings table; bad rows go to the quarantine."""
    base = job_dir(spark, "stream-append", folder, fresh=False)
    rstream.append_valid_ratings(spark, folder, "new_ratings.parque[t]", f"{base}/ratings",
                                 f"{base}/quarantine", f"{base}/checkpoint")
    if not files.exists(spark, f"{base}/ratings"):
        return spark.createDataFrame([], RATINGS_SCHEMA)
    return spark.read.schema(RATINGS_SCHEMA).parquet(f"{base}/ratings")


def stream_movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie statistics kept current over the rating log followed by the new ratings."""
    base = job_dir(spark, "stream-stats", folder, fresh=False)
    rstream.maintain_movie_stats(spark, folder, "{user_ratings,new_ratings}.parque[t]",
                                 f"{base}/stats", f"{base}/checkpoint")
    return rstream.current_stats(spark, f"{base}/stats", STATS_SCHEMA)


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score the request stream with the model saved last, fitting and saving one if absent."""
    base = job_dir(spark, "stream-requests", folder, fresh=False)
    path = collaborative.saved_model(spark, folder) or collaborative.save_new_model(spark, folder)
    model = sinks.load_model(path, spark)
    qstream.score_stream(spark, model, folder, "score_requests.parque[t]", f"{base}/scored",
                         f"{base}/unscorable", f"{base}/checkpoint")
    return qstream.read_outputs(spark, f"{base}/scored", qstream.SCORED_SCHEMA)


def stream_recommendations(spark: SparkSession, folder: str, rank: int = 8) -> DataFrame:
    """Top 25 of each user with new ratings, kept current as these arrive, from a saved model of the log.

    The first run for a rating log fits and saves the model; later ones load it. The current lists are
    written as a table of their own after each run.
    """
    log = read_table(spark, folder, "user_ratings")
    base = f"{job_dir(spark, 'stream-lists', folder, fresh=False)}/{content_key(log)}-{rank}"
    path = (collaborative.last_saved(spark, f"{base}/model")
            or collaborative.save_marked(cf.fit(ops.valid_ratings(log), rank), f"{base}/model"))
    supported = sinks.write_table(cf.support(log, read_table(spark, folder, "movies")).dropDuplicates(["movie_id"]),
                                  f"{job_dir(spark, 'supported', folder)}/movies")
    lstream.maintain_lists(spark, sinks.load_model(path, spark), log, supported, folder,
                           "new_ratings.parque[t]", f"{base}/tables", f"{base}/checkpoint")
    if not files.exists(spark, f"{base}/tables/received"):
        return spark.createDataFrame([], lstream.LISTS_SCHEMA)
    return sinks.write_table(lstream.current_lists(spark, f"{base}/tables"),
                             f"{job_dir(spark, 'current-lists', folder)}/recommendations")
