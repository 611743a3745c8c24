"""Per-film serving tables for the dashboard: cards, poster URLs, finances, tags.

Each is a narrow projection of the per-film snapshot: no shuffle beyond the
snapshot's own aggregation and the film-keyed joins of the bridges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import half_up, split_pieces, trim_unicode_space
from cinelake.operators.catalog import catalog_snapshot, joined_names

# Image host prefix of a card poster, and the card's fallback picture.
CARD_POSTER_BASE = "https://image.tmdb.org/t/p/w400"
CARD_PLACEHOLDER = (
    "https://images.unsplash.com/photo-1626814026160-2237a95fc5a0?q=80&w=400&h=600&fit=crop"
)

# Candidate poster hosts in the order a viewer tries them: a CDN mirror, the
# image host itself, and a local proxy path; then the fallback picture.
POSTER_PREFIXES = ("https://tmdb-image-prod.b-cdn.net", "https://image.tmdb.org", "/tmdb-proxy")
POSTER_PLACEHOLDER = "/default-movie-poster.png"

# Fixed, illustrative regional shares of revenue; not data.
SHARE_NORTH_AMERICA, SHARE_CHINA, SHARE_OTHER = 0.34, 0.12, 0.54


def film_cards(
    catalog: DataFrame,
    genres: DataFrame,
    directors: DataFrame,
    poster_base: str = CARD_POSTER_BASE,
    placeholder: str = CARD_PLACEHOLDER,
) -> DataFrame:
    """Card per film: title, year, credits, genres, rating, vote labels and a poster URL."""
    snap = catalog_snapshot(
        catalog.select("film_id", "title", "release_date", "runtime", "vote_average",
                       "vote_count", "poster_path")
    )
    films = (
        snap.join(joined_names(genres, "genre_name", "genres"), "film_id", "left")
        .join(joined_names(directors, "director_name", "directors"), "film_id", "left")
    )
    votes = F.col("vote_count")
    return films.select(
        "film_id",
        "title",
        F.year("release_date").alias("year"),
        "directors",
        "genres",
        "runtime",
        "release_date",
        F.col("vote_average").alias("rating"),
        F.when(votes.isNull(), F.lit("0"))
        .otherwise(F.concat(votes.cast("string"), F.lit("K"))).alias("votes_label"),
        F.coalesce(F.expr("vote_count div 10"), F.lit(0)).cast("bigint").alias("fan_count"),
        F.when(F.col("poster_path").isNull(), F.lit(placeholder))
        .otherwise(F.concat(F.lit(poster_base), F.col("poster_path"))).alias("poster_url"),
    )


def poster_urls(
    catalog: DataFrame,
    size: str = "w500",
    p1: str = POSTER_PREFIXES[0],
    p2: str = POSTER_PREFIXES[1],
    p3: str = POSTER_PREFIXES[2],
    placeholder: str = POSTER_PLACEHOLDER,
) -> DataFrame:
    """Ordered candidate poster URLs per film, or one placeholder row. Fetches nothing."""
    snap = catalog_snapshot(catalog.select("film_id", "poster_path"))
    p = trim_unicode_space(F.col("poster_path"))
    host = F.try_parse_url(p, F.lit("HOST"))
    path = F.try_parse_url(p, F.lit("PATH"))
    image_host = F.coalesce(host.contains("tmdb.org") | host.contains("b-cdn.net"), F.lit(False))
    marker = F.coalesce(F.instr(path, "/t/p/"), F.lit(0))
    after = F.substring(path, marker + 5, 1 << 30)
    slash = F.coalesce(F.instr(after, "/"), F.lit(0))
    is_url = p.startswith("http://") | p.startswith("https://")
    file_part = F.when(
        is_url & image_host & (marker > 0) & (slash > 0), F.substring(after, slash, 1 << 30)
    )
    rooted = F.when(p.startswith("/"), p).otherwise(F.concat(F.lit("/"), p))
    clean = F.coalesce(file_part, rooted)
    missing = F.col("poster_path").isNull() | (p == "") | (p == "null")
    candidates = F.when(
        missing,
        F.array(F.struct(F.lit(1).alias("candidate"), F.lit(placeholder).alias("url"))),
    ).otherwise(
        F.array(*[
            F.struct(F.lit(k).alias("candidate"),
                     F.concat(F.lit(f"{prefix}/t/p/{size}"), clean).alias("url"))
            for k, prefix in enumerate((p1, p2, p3), start=1)
        ])
    )
    return snap.select("film_id", F.inline(candidates))


def financial_breakdown(catalog: DataFrame) -> DataFrame:
    """Illustrative regional split of revenue, cost and ROI per film, in millions."""
    snap = catalog_snapshot(catalog.select("film_id", "budget", "revenue"))
    rev, bud = F.col("revenue"), F.col("budget")
    known = rev.isNotNull() & bud.isNotNull()

    def musd(x):
        return F.when(known, half_up(x / 1e6, 2)).otherwise(F.lit(0.0))

    return snap.select(
        "film_id",
        musd(rev).alias("global_musd"),
        musd(rev * SHARE_NORTH_AMERICA).alias("na_musd"),
        musd(rev * SHARE_CHINA).alias("china_musd"),
        musd(rev * SHARE_OTHER).alias("other_musd"),
        musd(bud).alias("cost_musd"),
        F.when(known & (bud > 0), half_up(rev / bud, 2)).alias("roi"),
    )


def revenue_trajectory(catalog: DataFrame) -> DataFrame:
    """Straight-line allocation of revenue over days 0, 10, ..., 90, in millions; not observed sales."""
    snap = catalog_snapshot(catalog.select("film_id", "revenue"))
    days = snap.select("film_id", "revenue", F.explode(F.sequence(F.lit(0), F.lit(90), F.lit(10))).alias("day"))
    r = F.col("day") / F.lit(90.0)
    rev = F.col("revenue")

    def alloc(x):
        return F.coalesce(F.floor(x / 1e6 + 0.5), F.lit(0)).cast("bigint")

    return days.select(
        "film_id",
        F.col("day").cast("int"),
        alloc(rev * r).alias("global_m"),
        alloc(rev * SHARE_NORTH_AMERICA * r).alias("na_m"),
        alloc(rev * SHARE_CHINA * r).alias("china_m"),
    )


def keyword_tags(catalog: DataFrame, genres: DataFrame, limit: int = 10) -> DataFrame:
    """Weighted tags per film: keyword pieces, then genre pieces, first occurrences, first `limit`."""
    snap = catalog_snapshot(catalog.select("film_id", "keywords"))
    films = snap.join(joined_names(genres, "genre_name", "genres"), "film_id", "left")
    empty = F.array().cast("array<string>")
    pieces = F.concat(
        F.coalesce(split_pieces(F.col("keywords")), empty),
        F.coalesce(split_pieces(F.col("genres")), empty),
    )
    tags = F.slice(F.array_distinct(pieces), 1, limit)
    return films.select("film_id", F.posexplode(tags).alias("position", "name")).select(
        "film_id",
        F.col("position").cast("int"),
        "name",
        (F.lit(10) - F.col("position")).cast("int").alias("weight"),
    )
