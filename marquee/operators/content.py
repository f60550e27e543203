"""Content-based recommendation: plot and metadata vectors and title-based neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import ENGLISH_STOP_WORDS
from marquee.operators import catalog, credits, similarity, text
from marquee.sources.sinks import write_table


def plot_vectors(items: DataFrame, stop_words=ENGLISH_STOP_WORDS, folder: str | None = None) -> DataFrame:
    """Unit-length TF-IDF vectors of the overviews, ``tmdb_id, term, weight``.

    The term counts are read twice, for the vocabulary and for the vectors. With ``folder`` they
    are written there, so that every overview is tokenised once.
    """
    counts = text.term_counts(items, "overview", stop_words)
    if folder:
        counts = write_table(counts, f"{folder}/term_counts")
    n_items = items.agg(F.count(F.lit(1))).scalar()
    return text.tfidf(counts, text.vocabulary(counts, n_items))


def plot_vectors_within(items: DataFrame, group: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """As :func:`plot_vectors`, with document frequencies counted among items of equal ``group``.

    Terms carry their group, so the same word in two groups is two terms.
    """
    counts = text.term_counts(items, "overview", stop_words).join(
        items.select("tmdb_id", F.col(group).alias("g")), "tmdb_id")
    sizes = items.groupBy(F.col(group).alias("g")).agg(F.count(F.lit(1)).alias("n"))
    term = F.concat_ws("\x1f", "g", "term").alias("term")
    vocab = (counts.groupBy("g", "term").agg(F.count(F.lit(1)).alias("df")).join(sizes, "g")
             .select(term, text.smooth_idf(F.col("n"), F.col("df")).alias("idf")))
    return text.tfidf(counts.select("tmdb_id", term, "tf"), vocab)


def soup_counts(items: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Raw term counts of each item's metadata soup."""
    return text.term_counts(credits.metadata_features(items), "soup", stop_words)


def metadata_vectors(items: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Soup counts scaled to unit length, so the dot product is the count-vector cosine."""
    return text.unit_counts(soup_counts(items, stop_words))


def neighbours_of(vectors: DataFrame, items: DataFrame, query_items: DataFrame,
                  k: int = 10, within: str | None = None) -> DataFrame:
    """``query_tmdb_id, rank, tmdb_id, title, score`` for each id of ``query_items``.

    With ``within``, a column of ``items``, only items of equal value are neighbours.
    """
    key = [within] if within else []
    if within:
        query_items = items.join(query_items.select("tmdb_id"), "tmdb_id", "left_semi")
    near = similarity.nearest(vectors.withColumnRenamed("tmdb_id", "id"),
                              query_items.select(F.col("tmdb_id").alias("id"), *key),
                              items.select(F.col("tmdb_id").alias("id"), *key), k, within=within)
    titles = items.select(F.col("tmdb_id").alias("item"), "title")
    return near.join(titles, "item").select(
        F.col("query_item").alias("query_tmdb_id"), "rank",
        F.col("item").alias("tmdb_id"), "title", "score")


def similar_for_titles(vectors: DataFrame, items: DataFrame, queries: DataFrame,
                       k: int = 10, within: str | None = None) -> DataFrame:
    """Neighbours of every item whose title equals a query title, one group per match.

    Neighbours are computed once per distinct matched item and joined back to the
    queries, so repeated titles cost nothing extra.
    """
    matched = catalog.resolve_titles(queries, items)
    near = neighbours_of(vectors, items, matched.select("tmdb_id").distinct(), k, within)
    return matched.select("query_id", F.col("tmdb_id").alias("query_tmdb_id")).join(
        near, "query_tmdb_id").select("query_id", "query_tmdb_id", "rank", "tmdb_id",
                                      "title", "score")


def approx_similar_for_titles(vectors: DataFrame, items: DataFrame, queries: DataFrame,
                             k: int = 10, max_df: int = 1000) -> DataFrame:
    """As :func:`similar_for_titles`, with candidates limited to items sharing a rare term."""
    matched = catalog.resolve_titles(queries, items)
    near = similarity.approx_nearest(vectors.withColumnRenamed("tmdb_id", "id"),
                                     matched.select(F.col("tmdb_id").alias("id")), k, max_df)
    titles = items.select(F.col("tmdb_id").alias("item"), "title")
    named = near.join(titles, "item").select(
        F.col("query_item").alias("query_tmdb_id"), "rank", F.col("item").alias("tmdb_id"),
        "title", "score")
    return matched.select("query_id", F.col("tmdb_id").alias("query_tmdb_id")).join(
        named, "query_tmdb_id").select("query_id", "query_tmdb_id", "rank", "tmdb_id",
                                       "title", "score")


def all_item_neighbours(vectors: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Neighbours of every item of the catalog."""
    return neighbours_of(vectors, items, items.select("tmdb_id"), k)


def item_of_movie(links: DataFrame, items: DataFrame) -> DataFrame:
    """``movie_id, tmdb_id`` for every movie linked to an item (the least id if to several)."""
    return (links.join(items.select("tmdb_id"), "tmdb_id", "left_semi")
            .groupBy("movie_id").agg(F.min("tmdb_id").alias("tmdb_id")))


def predict_from_history(requests: DataFrame, ratings: DataFrame, movie_items: DataFrame,
                         vectors: DataFrame) -> DataFrame:
    """Rating of each requested pair as the mean of the user's own ratings, weighted by similarity.

    ``requests`` holds ``request_id, user_id, movie_id``, ``ratings`` one rating per user and movie,
    ``vectors`` unit-length item vectors. Only terms that a requested movie shares with a movie
    of the same user's history meet, so no other pair of movies is ever formed. The requested
    movie's own ratings are not used. Requests without a similar rated movie give no row.
    Returns ``request_id, user_id, movie_id, prediction, n_used``.
    """
    terms = movie_items.join(vectors, "tmdb_id").select("movie_id", "term", "weight")
    asked = requests.select("user_id", "movie_id").distinct()
    wanted = asked.join(terms, "movie_id").select("user_id", "movie_id", "term", "weight")
    history = (ratings.select("user_id", F.col("movie_id").alias("rated_id"), "rating")
               .join(asked.select("user_id"), "user_id", "left_semi")
               .join(terms.select(F.col("movie_id").alias("rated_id"), "term", F.col("weight").alias("w")), "rated_id"))
    similar = (wanted.join(history, ["user_id", "term"]).where(F.col("movie_id") != F.col("rated_id"))
               .groupBy("user_id", "movie_id", "rated_id", "rating")
               .agg(F.sum(F.col("weight") * F.col("w")).alias("similarity")))
    scores = similar.groupBy("user_id", "movie_id").agg(
        (F.sum(F.col("similarity") * F.col("rating")) / F.sum("similarity")).alias("prediction"),
        F.count("*").alias("n_used"))
    return requests.select("request_id", "user_id", "movie_id").join(scores, ["user_id", "movie_id"]).select(
        "request_id", "user_id", "movie_id", "prediction", "n_used")


def unrated_like(requests: DataFrame, candidates: DataFrame, rated: DataFrame, movie_items: DataFrame,
                 vectors: DataFrame, k: int = 10) -> DataFrame:
    """For each requested pair, the ``k`` candidate movies most like the movie that the user has not rated.

    ``candidates`` holds ``movie_id``; those without an item, and those linked to the requested
    movie's own item, are left out. Similarities are ranked rounded to 6 decimals, ties by ascending
    id; zeros fill short lists. Returns ``request_id, user_id, movie_id, similarity``; a pair
    requested twice is searched once.
    """
    key = ["user_id", "movie_id"]
    asked = (requests.groupBy(*key).agg(F.min("request_id").alias("id")).join(movie_items, "movie_id")
             .withColumnRenamed("movie_id", "asked_id"))
    options = movie_items.join(candidates.select("movie_id").distinct(), "movie_id")
    barred = (rated.select("user_id", F.col("movie_id").alias("item")).join(asked, "user_id").select("id", "item")
              .unionByName(options.select("tmdb_id", F.col("movie_id").alias("item")).join(asked, "tmdb_id")
                           .select("id", "item"))
              .join(options.select(F.col("movie_id").alias("item")), "item", "left_semi"))
    near = similarity.nearest(options.join(vectors, "tmdb_id").select(F.col("movie_id").alias("id"), "term", "weight"),
                              asked.select("id"), options.select(F.col("movie_id").alias("id")), k,
                              query_vectors=asked.join(vectors, "tmdb_id").select("id", "term", "weight"), barred=barred)
    found = near.join(asked, F.col("query_item") == F.col("id")).select(
        "user_id", "asked_id", F.col("item").alias("found_id"), F.col("score").alias("similarity"))
    return (requests.select("request_id", "user_id", F.col("movie_id").alias("asked_id"))
            .join(found, ["user_id", "asked_id"])
            .select("request_id", "user_id", F.col("found_id").alias("movie_id"), "similarity"))
