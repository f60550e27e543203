"""Column expressions over rating rows: validity and reproducible hash splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star scale of the rating log: half steps from half a star to five stars.
VALID_STARS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def is_valid_rating(rating: Column | str = "rating") -> Column:
    """True for a non-NULL rating on the half-star scale, False otherwise (never NULL).

    Written as ``IS NOT NULL AND IN (...)`` so that the filter is pushed into the
    Parquet scan, where row-group statistics can skip data.
    """
    col = F.col(rating) if isinstance(rating, str) else rating
    return col.isNotNull() & col.isin(*VALID_STARS)


def rating_problem(rating: Column | str = "rating") -> Column:
    """Quarantine reason of a rating: NULL when valid, else 'null_rating' or 'invalid_rating'."""
    col = F.col(rating) if isinstance(rating, str) else rating
    return (F.when(col.isNull(), F.lit("null_rating"))
            .when(~is_valid_rating(col), F.lit("invalid_rating")))


def hash_bucket(seed: int, user: str = "user_id", item: str = "movie_id",
                buckets: int = 10) -> Column:
    """Bucket of a (user, item) pair: the first 8 hex digits of md5('seed:user:item'), mod buckets.

    The bucket depends only on the pair and the seed, so every row of a pair lands in
    the same part and the split does not depend on file layout or partitioning.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.col(user).cast("string"),
                       F.col(item).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, computed without a time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    whole_minutes = days * 1440 + F.hour(t) * 60 + F.minute(t)
    return whole_minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def latest_key(rated_at: str = "rated_at", rating: str = "rating", src: Column | None = None) -> Column:
    """One sortable number per valid rating row: time first, then ``src``, then rating.

    ``max_by(rating, latest_key())`` picks the latest version with a plain hash
    aggregate; a ``max`` over a struct of the same fields would force a sort-based one.
    Valid ratings are half steps, so ``rating * 10`` is a whole number below 100.
    """
    key = epoch_micros(rated_at)
    if src is not None:
        key = key * 10 + src
    return key * 100 + (F.col(rating) * 10).cast("bigint")
