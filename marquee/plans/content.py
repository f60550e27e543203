"""Content-side jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame. Jobs whose result is a table of record write it under the session's
shared folder (``spark.checkpoint.dir``) and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog, charts, content, credits, text
from marquee.operators import ratings as ops
from marquee.sources.sinks import write_table
from marquee.sources.tables import job_dir, read_table


def load_items(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """The items table: metadata inner-joined to credits on ``tmdb_id``; ``more`` names further columns."""
    return catalog.join_items(read_table(spark, folder, "movie_metadata"),
                              read_table(spark, folder, "movie_credits"), *more)


def join_metadata_credits(spark: SparkSession, folder: str) -> DataFrame:
    """The items table: metadata joined to credits, written and read back."""
    out = job_dir(spark, "items", folder)
    return write_table(load_items(spark, folder), f"{out}/items")


def unmatched_metadata_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Ids present in only one of metadata and credits: the rows the items join drops."""
    return catalog.unmatched_ids(read_table(spark, folder, "movie_metadata"),
                                 read_table(spark, folder, "movie_credits"))


def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row of headline sizes: rating rows, valid ratings, users, rated movies, movies, metadata, credits, items."""
    return catalog.dataset_counts(read_table(spark, folder, "user_ratings"),
                                  read_table(spark, folder, "movies"),
                                  read_table(spark, folder, "movie_metadata"),
                                  read_table(spark, folder, "movie_credits"))


def resolve_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested title mapped to the items carrying exactly that title (no trimming or case folding)."""
    return catalog.resolve_titles(read_table(spark, folder, "title_queries"),
                                  load_items(spark, folder))


def repeated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles shared by several metadata rows, with their ids: the ambiguous title lookups."""
    return catalog.repeated_titles(read_table(spark, folder, "movie_metadata"))


def chart_constants(spark: SparkSession, folder: str) -> DataFrame:
    """The chart's mean vote C, exact 0.9-quantile vote threshold m, and item counts."""
    return charts.chart_constants(load_items(spark, folder))


def weighted_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 items by weighted rating."""
    return charts.weighted_chart(load_items(spark, folder))


def qualified_items_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Every item that qualifies for the chart, scored and ranked."""
    return charts.qualified_items_scored(load_items(spark, folder))


def trending_now(spark: SparkSession, folder: str) -> DataFrame:
    """The six most popular items."""
    return charts.trending(load_items(spark, folder))


def weighted_chart_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 by weighted rating within each genre, constants per genre."""
    return charts.chart_by_genre(load_items(spark, folder))


def approx_vote_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """An approximate vote threshold with a bounded rank error, for very large catalogs."""
    return charts.approx_vote_threshold(load_items(spark, folder))


def credit_people(spark: SparkSession, folder: str) -> DataFrame:
    """One row per credited person of the cast and crew lists, with stored position."""
    return credits.credit_people(read_table(spark, folder, "movie_credits"))


def movie_directors(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's director: the first crew entry whose job is exactly Director."""
    return credits.movie_directors(read_table(spark, folder, "movie_credits"))


def metadata_features(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised keyword, cast, director and genre features and the metadata soup."""
    return credits.metadata_features(load_items(spark, folder))


def invalid_list_cells(spark: SparkSession, folder: str) -> DataFrame:
    """List cells that do not parse as lists of records, for quarantine."""
    return credits.invalid_list_cells(read_table(spark, folder, "movie_metadata"),
                                      read_table(spark, folder, "movie_credits"))


def overview_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case word tokens of each overview, stop words removed."""
    return text.tokens(load_items(spark, folder), "overview")


def overview_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw term counts per item over the overviews."""
    return text.term_counts(load_items(spark, folder), "overview")


def overview_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and smoothed idf of every overview term."""
    items = load_items(spark, folder)
    counts = text.term_counts(items, "overview")
    return text.vocabulary(counts, items.agg(F.count(F.lit(1))).scalar())


def overview_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-length TF-IDF weights per item and overview term."""
    return content.plot_vectors(load_items(spark, folder), folder=job_dir(spark, "plot-terms", folder))


def soup_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw term counts of each item's metadata soup."""
    return content.soup_counts(load_items(spark, folder))


def _vectors_table(spark: SparkSession, vectors: DataFrame, folder: str, name: str) -> DataFrame:
    """Write item vectors once; both sides of the blocked product then read the table."""
    return write_table(vectors, f"{job_dir(spark, name, folder)}/vectors")


def _plot_vectors_table(spark: SparkSession, items: DataFrame, folder: str) -> DataFrame:
    return _vectors_table(spark, content.plot_vectors(items, folder=job_dir(spark, "plot-terms", folder)), folder,
                          "plot-vectors")


def similar_by_plot(spark: SparkSession, folder: str) -> DataFrame:
    """The ten items most similar by plot TF-IDF cosine, for each requested title."""
    items = load_items(spark, folder)
    vectors = _plot_vectors_table(spark, items, folder)
    return content.similar_for_titles(vectors, items, read_table(spark, folder, "title_queries"))


def similar_by_plot_in_language(spark: SparkSession, folder: str) -> DataFrame:
    """As ``similar_by_plot``, among items of the requested item's original language only."""
    items = load_items(spark, folder, "original_language")
    vectors = _vectors_table(spark, content.plot_vectors_within(items, "original_language"), folder,
                             "plot-vectors-by-language")
    return content.similar_for_titles(vectors, items, read_table(spark, folder, "title_queries"),
                                      within="original_language")


def similar_by_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """The ten items most similar by metadata-soup count cosine, for each requested title."""
    items = load_items(spark, folder)
    vectors = _vectors_table(spark, content.metadata_vectors(items), folder, "soup-vectors")
    return content.similar_for_titles(vectors, items, read_table(spark, folder, "title_queries"))


def approx_plot_neighbours(spark: SparkSession, folder: str, max_df: int = 1000) -> DataFrame:
    """Plot neighbours of requested titles from rare-term candidates, scored exactly."""
    items = load_items(spark, folder)
    vectors = _plot_vectors_table(spark, items, folder)
    return content.approx_similar_for_titles(vectors, items,
                                             read_table(spark, folder, "title_queries"),
                                             max_df=max_df)


def plot_neighbours_all_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every item's ten nearest items by plot, written as a lookup table."""
    items = load_items(spark, folder)
    out = job_dir(spark, "plot-neighbours", folder)
    vectors = write_table(content.plot_vectors(items, folder=out), f"{out}/vectors")
    return write_table(content.all_item_neighbours(vectors, items), f"{out}/neighbours")


def metadata_neighbours_all_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every item's ten nearest items by metadata soup, written as a lookup table."""
    items = load_items(spark, folder)
    out = job_dir(spark, "metadata-neighbours", folder)
    vectors = write_table(content.metadata_vectors(items), f"{out}/vectors")
    return write_table(content.all_item_neighbours(vectors, items), f"{out}/neighbours")


def predict_by_content(spark: SparkSession, folder: str) -> DataFrame:
    """Requested ratings predicted from the user's own ratings of movies with like metadata.

    Unlike the factor model this also scores movies that nobody has rated.
    """
    items = load_items(spark, folder)
    vectors = _vectors_table(spark, content.metadata_vectors(items), folder, "soup-vectors")
    current = ops.upsert_ratings(read_table(spark, folder, "user_ratings"), read_table(spark, folder, "new_ratings"))
    linked = content.item_of_movie(read_table(spark, folder, "movie_links"), items)
    return content.predict_from_history(read_table(spark, folder, "score_requests"), current, linked, vectors)
