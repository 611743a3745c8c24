"""Community accounts and written reviews.

Reviews can be re-delivered as identical copies, so every review statistic
starts from one row per review_id. Enrichment joins reviews (large) to
accounts and to the per-film snapshot; the planner picks broadcast or
sort-merge from the measured sizes, and adaptive skew handling splits the
partition of a film that draws a large share of reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import half_up, pages, search_tokens
from cinelake.operators.catalog import catalog_snapshot
from cinelake.operators.ranking import page_ranked, page_within, top_ranked

ACCOUNT_COLUMNS = ["account_id", "username", "nickname", "avatar", "email", "role", "status",
                   "created_at", "updated_at"]
REVIEW_COLUMNS = ["review_id", "account_id", "film_id", "rating", "content", "sentiment",
                  "created_at", "updated_at"]
ENRICHED_COLUMNS = REVIEW_COLUMNS + ["user_name", "user_avatar", "movie_title", "movie_poster"]

# Avatar service used when an author has no avatar; the account id is appended.
AVATAR_BASE = "https://i.pravatar.cc/150?u="


def _active(value) -> bool:
    return value is not None and not (isinstance(value, str) and value == "")


# ---------------------------------------------------------------- accounts

def filter_accounts(
    accounts: DataFrame,
    keyword: str | None = None,
    role: str | None = None,
    status: int | None = None,
) -> DataFrame:
    """Accounts sharing a search token with the keyword (username or nickname), role and status.

    Tokens are lower-cased runs of three or more letters, digits or
    underscores; relevance filters only, it never orders.
    """
    cond: Column = F.lit(True)
    if _active(keyword):
        wanted = search_tokens(F.lit(keyword))
        have = F.concat(search_tokens(F.col("username")), search_tokens(F.col("nickname")))
        cond = cond & F.coalesce(F.arrays_overlap(wanted, have), F.lit(False))
    if _active(role):
        cond = cond & (F.lower(F.col("role")) == F.lit(role.lower()))
    if _active(status):
        cond = cond & (F.col("status") == F.lit(int(status)))
    return accounts.filter(cond)


def lookup_accounts(accounts: DataFrame, keys: DataFrame, by: str = "id") -> DataFrame:
    """Accounts whose id (or username, ignoring case) is in the one-column table `keys`."""
    key = keys.select(F.col(keys.columns[0]).alias("key")).distinct()
    if by == "id":
        return accounts.join(key, accounts["account_id"] == key["key"], "left_semi")
    if by == "username":
        lowered = key.select(F.lower(F.col("key").cast("string")).alias("key"))
        return accounts.join(lowered, F.lower(accounts["username"]) == lowered["key"], "left_semi")
    raise ValueError("by is 'id' or 'username'")


def count_accounts(accounts: DataFrame, page_size: int = 20, **filters) -> DataFrame:
    """Passing accounts and the number of list pages."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    total = filter_accounts(accounts, **filters).agg(F.count(F.lit(1)).alias("total"))
    return total.select("total", pages(F.col("total"), page_size).alias("pages"))


def search_accounts(accounts: DataFrame, page: int = 1, page_size: int = 20, **filters) -> DataFrame:
    """One page of the account list, newest first."""
    order = [F.col("created_at").desc(), F.col("account_id").desc()]
    ranked = page_ranked(filter_accounts(accounts, **filters), order, page, page_size)
    return ranked.select("rank", *ACCOUNT_COLUMNS)


def accounts_by_cursor(accounts: DataFrame, last_id: int, page_size: int = 20) -> DataFrame:
    """Keyset page: accounts below `last_id`, highest id first. The id test reaches the scan."""
    below = accounts.filter(F.col("account_id") < F.lit(int(last_id)))
    return top_ranked(below, [F.col("account_id").desc()], page_size).select("rank", *ACCOUNT_COLUMNS)


# ----------------------------------------------------------------- reviews

def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id; re-delivered copies are identical rows."""
    return reviews.dropDuplicates(["review_id"])


def _with_author_and_film(reviews: DataFrame, accounts: DataFrame, catalog: DataFrame) -> DataFrame:
    authors = accounts.select(
        "account_id", F.col("nickname").alias("user_name"), F.col("avatar").alias("user_avatar")
    )
    films = catalog_snapshot(catalog.select("film_id", "title", "poster_path")).select(
        "film_id", F.col("title").alias("movie_title"), F.col("poster_path").alias("movie_poster")
    )
    return reviews.join(authors, "account_id", "left").join(films, "film_id", "left")


def enrich_reviews(reviews: DataFrame, accounts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each review with its author's nickname and avatar and its film's title and poster.

    Orphans stay with nulls; the film side is the one-row-per-id snapshot, so a
    repeated catalogue id never multiplies reviews.
    """
    return _with_author_and_film(distinct_reviews(reviews), accounts, catalog).select(*ENRICHED_COLUMNS)


def _iso_local(ts: Column) -> Column:
    """ISO-8601 local text: seconds only when non-zero or fractional; 3 or 6 fraction digits."""
    text = F.translate(ts.cast("string"), " ", "T")  # as stored: formatting functions would pass through the session's zone
    minute, seconds = F.substring(text, 1, 16), F.substring(text, 17, 3)
    fraction = F.substring(text, 21, 6)
    digits = F.when(F.length(fraction) <= 3, 3).otherwise(6)
    return (
        F.when(ts.isNull(), F.lit(""))
        .when((fraction == "") & (seconds == ":00"), minute)
        .when(fraction == "", F.concat(minute, seconds))
        .otherwise(F.concat(minute, seconds, F.lit("."), F.rpad(fraction, digits, F.lit("0"))))
    )


def review_cards(enriched: DataFrame, avatar_base: str = AVATAR_BASE) -> DataFrame:
    """Feed cards with display defaults for author, avatar, sentiment, title and date."""
    return enriched.select(
        "review_id",
        F.coalesce(F.col("user_name"), F.lit("Anonymous")).alias("author"),
        F.coalesce(
            F.col("user_avatar"), F.concat(F.lit(avatar_base), F.col("account_id").cast("string"))
        ).alias("avatar"),
        "rating",
        F.coalesce(F.col("sentiment"), F.lit("Neutral")).alias("sentiment"),
        "content",
        F.coalesce(F.col("movie_title"), F.lit("Unknown")).alias("movie_title"),
        _iso_local(F.col("created_at")).alias("date"),
    )


def review_stats_by_film(
    reviews: DataFrame, catalog: DataFrame, film_ids: DataFrame | None = None
) -> DataFrame:
    """Review count and mean rating (2 dp) per requested film; 0 and 0.0 without reviews."""
    ids = (catalog if film_ids is None else film_ids).select("film_id").distinct()
    stats = distinct_reviews(reviews.select("review_id", "film_id", "rating")).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating")
    )
    return ids.join(stats, "film_id", "left").select(
        "film_id",
        F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
        F.coalesce(half_up(F.col("avg_rating"), 2), F.lit(0.0)).alias("avg_rating"),
    )


def review_counts_by_account(
    reviews: DataFrame, accounts: DataFrame, account_ids: DataFrame | None = None
) -> DataFrame:
    """Distinct reviews written per requested account; 0 when none."""
    ids = (accounts if account_ids is None else account_ids).select("account_id").distinct()
    counts = distinct_reviews(reviews.select("review_id", "account_id")).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("review_count")
    )
    return ids.join(counts, "account_id", "left").select(
        "account_id", F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count")
    )


def _newest() -> list[Column]:
    return [F.col("created_at").desc(), F.col("review_id").desc()]


_PAGE_COLUMNS = ["rank", "review_id", "account_id", "film_id", "rating", "content", "sentiment",
                 "created_at", "user_name", "user_avatar", "movie_title", "movie_poster"]


def _listed(chosen: DataFrame, reviews: DataFrame, accounts: DataFrame, catalog: DataFrame) -> DataFrame:
    """The chosen reviews (review_id, rank) with their text, author and film.

    Reviews are chosen on their ids and sort keys alone, so only listed ones
    carry their text through a join or meet accounts and films.
    """
    same = reviews["review_id"].eqNullSafe(chosen["review_id"])
    rows = distinct_reviews(reviews.join(chosen.select("review_id", "rank"), same).drop(chosen["review_id"]))
    return _with_author_and_film(rows, accounts, catalog)


def _page_per(
    key: str, reviews: DataFrame, accounts: DataFrame, catalog: DataFrame, page: int, page_size: int,
    ids: DataFrame | None,
) -> DataFrame:
    keyed = distinct_reviews(reviews.select("review_id", key, "created_at"))
    if ids is not None:
        keyed = keyed.join(ids.select(key), key, "left_semi")
    chosen = page_within(keyed, [key], _newest(), page, page_size)
    return _listed(chosen, reviews, accounts, catalog).select(key, *[c for c in _PAGE_COLUMNS if c != key])


def reviews_by_film(
    reviews: DataFrame, accounts: DataFrame, catalog: DataFrame, page: int = 1, page_size: int = 10,
    film_ids: DataFrame | None = None,
) -> DataFrame:
    """Per film, one page of its reviews, newest first."""
    return _page_per("film_id", reviews, accounts, catalog, page, page_size, film_ids)


def reviews_by_account(
    reviews: DataFrame, accounts: DataFrame, catalog: DataFrame, page: int = 1, page_size: int = 10,
    account_ids: DataFrame | None = None,
) -> DataFrame:
    """Per account, one page of its reviews, newest first."""
    return _page_per("account_id", reviews, accounts, catalog, page, page_size, account_ids)


def latest_reviews(reviews: DataFrame, accounts: DataFrame, catalog: DataFrame, limit: int = 10) -> DataFrame:
    """Newest reviews overall."""
    chosen = top_ranked(distinct_reviews(reviews.select("review_id", "created_at")), _newest(), limit)
    return _listed(chosen, reviews, accounts, catalog).select(*_PAGE_COLUMNS).orderBy("rank")


def hot_reviews(reviews: DataFrame, accounts: DataFrame, catalog: DataFrame, limit: int = 5) -> DataFrame:
    """Highest-rated reviews, newest first among equal ratings."""
    keyed = distinct_reviews(reviews.select("review_id", "created_at", "rating"))
    chosen = top_ranked(keyed, [F.col("rating").desc_nulls_last(), *_newest()], limit)
    return _listed(chosen, reviews, accounts, catalog).select(*_PAGE_COLUMNS).orderBy("rank")


def review_sentiment_mix(reviews: DataFrame) -> DataFrame:
    """Per film, how its distinct reviews split across sentiments, with each share of the film.

    Sentiment is the stored label trimmed and capitalised ('neutral' and
    'Neutral' are one class); a missing label counts as 'Neutral', as on the
    review cards. Share is count / film total, rounded half-up to 4 decimals.
    """
    low = F.lower(F.trim(F.col("sentiment")))
    label = F.concat(F.upper(F.substring(low, 1, 1)), F.substring(low, 2, 1 << 30))
    label = F.when(F.col("sentiment").isNull() | (label == ""), F.lit("Neutral")).otherwise(label)
    counts = distinct_reviews(reviews.select("review_id", "film_id", "sentiment")).groupBy(
        "film_id", label.alias("sentiment")
    ).agg(F.count(F.lit(1)).alias("review_count"))
    total = F.sum("review_count").over(Window.partitionBy("film_id"))
    return counts.select(
        "film_id", "sentiment", "review_count",
        half_up(F.col("review_count") / total, 4).alias("share"),
    )
