import json

from cinelake.operators import catalog
from cinelake.plans import dashboard
from cinelake.sources.tables import read_tables


def test_bundle_sections(spark, sf_small):
    rows = dashboard.bundle_query(spark, sf_small).collect()
    sections = {}
    for r in rows:
        sections.setdefault(r.section, []).append((r.rank, json.loads(r.item)))
    assert set(sections) == {"hero", "keywords", "financials", "trajectory", "star_graph", "trends",
                             "genres", "latest_reviews", "discovery"}
    films, genres = read_tables(spark, sf_small, "film_catalog", "film_genres")
    hero_id = catalog.top_grossing_films(films, genres, 1).first().film_id
    for name in ("hero", "keywords", "financials", "trajectory", "star_graph"):
        assert {item["film_id"] for _, item in sections[name]} == {hero_id}, name
    assert [rank for rank, _ in sorted(sections["trajectory"], key=lambda x: x[0])] == list(range(1, 11))
    assert len(sections["latest_reviews"]) == 5 and len(sections["discovery"]) == 6
    assert len(sections["genres"]) <= 8
