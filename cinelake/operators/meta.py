"""The analytics base table built from film_meta, and per-film bridge counts.

film_meta carries ids, dates and collection numbers as text, with NaN and
infinite measures. `clean_film_meta` is the one place those are settled, and
both the quadrant chart and the revenue model start from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import finite_or_zero, leading_year, trim_space

_INTEGER = r"^[+-]?[0-9]{1,9}$"


def release_month(date_text: Column) -> Column:
    """Month 1-12 from a loosely formatted date text, else 6.

    The second '-' token when it is an integer 1-12; else the month of a
    leading 'yyyy/m' or 'yyyy-m' when 1-12; else 6.
    """
    t = trim_space(date_text)
    second = F.try_element_at(F.split(t, "-"), F.lit(2))
    second_month = F.when(second.rlike(_INTEGER), second.cast("int"))
    lead = F.regexp_extract(t, r"^([0-9]{4})[/-]([0-9]{1,2})", 2)
    lead_month = F.when(lead != "", lead.cast("int"))
    return F.coalesce(
        F.when(second_month.between(1, 12), second_month),
        F.when(lead_month.between(1, 12), lead_month),
        F.lit(6),
    ).cast("int")


def clean_film_meta(meta: DataFrame) -> DataFrame:
    """One row per film_meta row with a non-blank id; repeated ids stay.

    Measures: null, NaN and infinities become 0.0 (vote_count null becomes 0).
    Title is trimmed, falling back to the id. Year and month are parsed from
    the trimmed date text; has_collection is 0 for a null, empty or '0'
    collection id.
    """
    film_id = F.col("film_id")
    title = trim_space(F.col("title"))
    month = release_month(F.col("release_date"))
    collection = trim_space(F.col("collection_id"))
    return (
        meta.filter(film_id.isNotNull() & (trim_space(film_id) != ""))
        .select(
            film_id,
            F.when(title.isNull() | (title == ""), film_id).otherwise(title).alias("title"),
            leading_year(F.col("release_date")).alias("year"),
            month.alias("month"),
            *[finite_or_zero(F.col(c)).alias(c) for c in ("budget", "revenue", "vote_average")],
            F.coalesce(F.col("vote_count"), F.lit(0)).cast("bigint").alias("vote_count"),
            *[finite_or_zero(F.col(c)).alias(c) for c in ("runtime", "popularity")],
            F.when(collection.isNull() | (collection == "") | (collection == "0"), 0)
            .otherwise(1).cast("int").alias("has_collection"),
            "original_language",
            "loaded_at",
        )
    )


def genres_by_film(genres: DataFrame) -> DataFrame:
    """Per film, its trimmed non-blank genre names in code-point order, repeats kept."""
    name = trim_space(F.col("genre_name"))
    return (
        genres.select("film_id", name.alias("genre_name"))
        .filter(F.col("genre_name").isNotNull() & (F.col("genre_name") != ""))
        .groupBy("film_id")
        .agg(F.array_sort(F.collect_list("genre_name")).alias("genres"))
    )


def genre_counts(genres: DataFrame) -> DataFrame:
    """Genre bridge rows per film, repeats and blank names included."""
    return genres.groupBy("film_id").agg(F.count(F.lit(1)).alias("genre_rows"))


def company_counts(companies: DataFrame) -> DataFrame:
    """Company bridge rows per film, repeats included."""
    return companies.groupBy("film_id").agg(F.count(F.lit(1)).alias("company_rows"))


def top_billed_cast_counts(cast: DataFrame) -> DataFrame:
    """Per film, how many credits fall in the first seven when numbered by cast id.

    Numbering every row and keeping numbers below 8 counts min(rows, 7), so a
    plain count replaces the per-film sort.
    """
    return (
        cast.filter(F.col("film_id").isNotNull())
        .groupBy("film_id")
        .agg(F.least(F.count(F.lit(1)), F.lit(7)).cast("bigint").alias("top_billed"))
    )
