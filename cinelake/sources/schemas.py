"""Declared schemas of the source tables.

Every job reads its inputs through these types, so a drifting export fails at
the scan instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, I = StringType(), LongType(), DoubleType(), IntegerType()
TS, DT, B = TimestampNTZType(), DateType(), BooleanType()

FILM_CATALOG = _struct(
    ("film_id", L), ("title", S), ("original_language", S), ("overview", S),
    ("release_date", DT), ("budget", L), ("revenue", L), ("runtime", D),
    ("vote_average", D), ("vote_count", L), ("popularity", D),
    ("poster_path", S), ("keywords", S),
)

FILM_META = _struct(
    ("film_id", S), ("title", S), ("release_date", S), ("budget", D), ("revenue", D),
    ("vote_average", D), ("vote_count", L), ("runtime", D), ("popularity", D),
    ("collection_id", S), ("original_language", S), ("loaded_at", TS),
)

FILM_GENRES = _struct(("film_id", L), ("genre_name", S))
FILM_CAST = _struct(("film_id", L), ("cast_id", L), ("cast_name", S), ("character_name", S))
FILM_DIRECTORS = _struct(("film_id", L), ("director_id", L), ("director_name", S))
FILM_COMPANIES = _struct(("film_id", L), ("company_id", L), ("company_name", S))

AUDIENCE_RATINGS = _struct(("user_id", L), ("film_id", L), ("rating", D), ("rated_at", TS))

ACCOUNTS = _struct(
    ("account_id", L), ("username", S), ("nickname", S), ("avatar", S), ("email", S),
    ("role", S), ("status", I), ("created_at", TS), ("updated_at", TS),
)

FILM_REVIEWS = _struct(
    ("review_id", L), ("account_id", L), ("film_id", L), ("rating", D), ("content", S),
    ("sentiment", S), ("created_at", TS), ("updated_at", TS),
)

KG_NODES = _struct(
    ("node_id", S), ("label", S), ("node_type", S), ("size_score", D), ("year", S),
    ("vote_average", S), ("seq", L),
)

KG_EDGES = _struct(("source", S), ("target", S), ("rel", S), ("weight", D), ("edge_desc", S))

FILM_CHANGE = _struct(
    ("title", S), ("original_language", S), ("overview", S), ("release_date", DT),
    ("budget", L), ("revenue", L), ("runtime", D), ("vote_average", D), ("poster_path", S),
)
REVIEW_CHANGE = _struct(
    ("account_id", L), ("film_id", L), ("rating", D), ("content", S), ("sentiment", S),
)
ACCOUNT_CHANGE = _struct(
    ("username", S), ("nickname", S), ("avatar", S), ("email", S), ("role", S), ("status", I),
)

CHANGE_LOG = _struct(
    ("change_seq", L), ("entity", S), ("op", S), ("target_id", L), ("changed_at", TS),
    ("film", FILM_CHANGE), ("review", REVIEW_CHANGE), ("account", ACCOUNT_CHANGE),
)

TABLES: dict[str, StructType] = {
    "film_catalog": FILM_CATALOG,
    "film_meta": FILM_META,
    "film_genres": FILM_GENRES,
    "film_cast": FILM_CAST,
    "film_directors": FILM_DIRECTORS,
    "film_companies": FILM_COMPANIES,
    "audience_ratings": AUDIENCE_RATINGS,
    "accounts": ACCOUNTS,
    "film_reviews": FILM_REVIEWS,
    "kg_nodes": KG_NODES,
    "kg_edges": KG_EDGES,
    "change_log": CHANGE_LOG,
}
