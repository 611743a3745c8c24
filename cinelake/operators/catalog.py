"""The film catalogue: deduplicated snapshot, search, details and top lists.

The raw catalogue repeats film ids (one row per import). The snapshot takes the
maximum of every column on its own, so its row need not equal any input row;
search keeps the raw rows for matching and widens only the page it returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import pages, trim_space
from cinelake.operators.ranking import page_ranked, rank_all, top_ranked

# Column order of a catalogue list row (search page, top lists, details).
LIST_COLUMNS = [
    "film_id", "title", "original_language", "overview", "runtime", "release_date",
    "vote_average", "budget", "revenue", "poster_path",
]

SORT_KEYS = {"id": "film_id", "title": "title", "vote_average": "vote_average",
             "revenue": "revenue", "budget": "budget", "release_date": "release_date"}


def catalog_snapshot(catalog: DataFrame) -> DataFrame:
    """One row per film id; every other column is its own maximum over the id's rows.

    Columns a caller does not use are pruned from the aggregation by the optimizer.
    """
    others = [c for c in catalog.columns if c != "film_id"]
    return catalog.groupBy("film_id").agg(*[F.max(c).alias(c) for c in others])


def widen(catalog: DataFrame, ranked: DataFrame) -> DataFrame:
    """Snapshot rows of a short ranked list of films (film_id, rank); other films are dropped before aggregating."""
    rows = catalog.join(ranked, catalog["film_id"].eqNullSafe(ranked["film_id"])).drop(ranked["film_id"])
    return catalog_snapshot(rows)


def joined_names(bridge: DataFrame, name_col: str, alias: str) -> DataFrame:
    """Per film, its distinct non-null names in code-point order joined by ', '."""
    names = F.array_sort(F.collect_set(name_col))
    return bridge.groupBy("film_id").agg(
        F.when(F.size(names) > 0, F.array_join(names, ", ")).alias(alias)
    )


def _active(value) -> bool:
    return value is not None and not (isinstance(value, str) and value == "")


def _like_contains(text: str) -> str:
    """A LIKE pattern for 'contains text', keeping '%' and '_' as wildcards."""
    return "%" + text.replace("\\", "\\\\") + "%"


def filter_films(
    catalog: DataFrame,
    genres: DataFrame,
    title: str | None = None,
    genre: str | None = None,
    min_rating: float | None = None,
    max_rating: float | None = None,
    year: int | None = None,
    min_budget: int | None = None,
    max_budget: int | None = None,
) -> DataFrame:
    """Raw catalogue rows passing every active search predicate.

    The year test is a date range, so it reaches the Parquet scan as a pushed
    filter. The genre test is a semi-join: repeated genre rows cannot multiply
    catalogue rows.
    """
    cond: Column = F.lit(True)
    if _active(title):
        cond = cond & F.col("title").ilike(_like_contains(title))
    if _active(min_rating):
        cond = cond & (F.col("vote_average") >= F.lit(float(min_rating)))
    if _active(max_rating):
        cond = cond & (F.col("vote_average") <= F.lit(float(max_rating)))
    if _active(year):
        y = int(year)
        cond = cond & (F.col("release_date") >= F.make_date(F.lit(y), F.lit(1), F.lit(1)))
        cond = cond & (F.col("release_date") < F.make_date(F.lit(y + 1), F.lit(1), F.lit(1)))
    if _active(min_budget):
        cond = cond & (F.col("budget") >= F.lit(int(min_budget)))
    if _active(max_budget):
        cond = cond & (F.col("budget") <= F.lit(int(max_budget)))
    out = catalog.filter(cond)
    if _active(genre):
        members = genres.filter(F.lower("genre_name") == F.lit(genre.lower())).select("film_id")
        out = out.join(members, "film_id", "left_semi")
    return out


def count_films(catalog: DataFrame, genres: DataFrame, page_size: int = 20, **filters) -> DataFrame:
    """Distinct matching film ids and the number of result pages."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    total = F.count_distinct("film_id")
    return (
        filter_films(catalog, genres, **filters)
        .agg(total.alias("total"))
        .select(F.col("total").cast("bigint"), pages(F.col("total"), page_size).alias("pages"))
    )


def _sort_order(order_by: str | None, order_dir: str | None) -> tuple[str, bool]:
    key = SORT_KEYS.get((order_by or "").lower(), "revenue")
    return key, (order_dir or "").lower() == "desc"


def _ordering(key: str, descending: bool) -> list[Column]:
    k = F.col(key).desc() if descending else F.col(key).asc()
    return [k, F.col("film_id").asc()]


def with_genres(films: DataFrame, genres: DataFrame) -> DataFrame:
    """Attach the joined genre names to a short list of films.

    The genre bridge is first cut to the listed films by a semi-join. The
    planner broadcasts the ids if they are few.
    """
    ids = films.select("film_id")
    names = joined_names(genres.join(ids, "film_id", "left_semi"), "genre_name", "genres")
    return films.join(names, "film_id", "left")


def search_films(
    catalog: DataFrame,
    genres: DataFrame,
    order_by: str = "revenue",
    order_dir: str = "DESC",
    page: int = 1,
    page_size: int = 20,
    **filters,
) -> DataFrame:
    """One sorted page of search results.

    Step one ranks ids by the maximum sort key over their matching rows and
    takes the page. Step two widens only those ids to the snapshot row (maxima
    over all their rows, matching or not), attaches genres and sorts again.
    """
    key, descending = _sort_order(order_by, order_dir)
    matching = filter_films(catalog, genres, **filters)
    if key == "film_id":
        keyed = matching.select("film_id").distinct()
    else:
        keyed = matching.groupBy("film_id").agg(F.max(key).alias(key))
    page_ids = page_ranked(keyed, _ordering(key, descending), page, page_size)
    rows = catalog.join(page_ids.select("film_id"), "film_id", "left_semi")
    widened = with_genres(catalog_snapshot(rows), genres)
    ranked = top_ranked(widened, _ordering(key, descending), None)
    return ranked.select("rank", *LIST_COLUMNS, "genres")


def film_details(
    catalog: DataFrame,
    genres: DataFrame,
    directors: DataFrame,
    cast: DataFrame,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Every film (or those in `ids`, a one-column film_id table) with joined genres, directors, cast.

    All four inputs are reduced to one row per film id before joining, so the
    joins line up on the same film_id hash partitioning.
    """
    films = catalog if ids is None else catalog.join(ids.select("film_id"), "film_id", "left_semi")
    snap = catalog_snapshot(films)
    return (
        snap.join(joined_names(genres, "genre_name", "genres"), "film_id", "left")
        .join(joined_names(directors, "director_name", "directors"), "film_id", "left")
        .join(joined_names(cast, "cast_name", "cast_names"), "film_id", "left")
        .select(*LIST_COLUMNS, "genres", "directors", "cast_names")
    )


def list_genres(genres: DataFrame, clean: bool = False) -> DataFrame:
    """Genre filter options: as stored, or trimmed, non-blank and ranked in code-point order."""
    if not clean:
        return (
            genres.filter(F.col("genre_name").isNotNull())
            .select("genre_name").distinct()
            .withColumn("rank", F.lit(None).cast("int"))
        )
    names = genres.select(trim_space(F.col("genre_name")).alias("genre_name"))
    names = names.filter(F.col("genre_name") != "").distinct()
    return rank_all(names, [F.col("genre_name").asc()])


def _top_films(catalog: DataFrame, genres: DataFrame, key: str, limit: int) -> DataFrame:
    order = [F.col(key).desc_nulls_last(), F.col("film_id").asc()]
    top = top_ranked(catalog_snapshot(catalog.select("film_id", key)), order, limit)
    widened = widen(catalog, top.select("film_id", "rank"))
    return with_genres(widened, genres).select("rank", *LIST_COLUMNS, "genres").orderBy("rank")


def top_grossing_films(catalog: DataFrame, genres: DataFrame, limit: int = 10) -> DataFrame:
    """Highest-revenue films of the snapshot, with genres."""
    return _top_films(catalog, genres, "revenue", limit)


def top_rated_films(catalog: DataFrame, genres: DataFrame, limit: int = 10) -> DataFrame:
    """Best-rated films of the snapshot, with genres; no minimum vote count."""
    return _top_films(catalog, genres, "vote_average", limit)
