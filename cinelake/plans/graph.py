"""Knowledge-graph jobs: the build, and queries over the resolved graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import catalog
from cinelake.operators import graph as g
from cinelake.operators import graph_assembly
from cinelake.operators.collaboration import collaboration_steps
from cinelake.plans.exports import export_table
from cinelake.plans.outputs import publish_tables
from cinelake.sources.kg_csv import read_kg_csv
from cinelake.sources.lake import current_location, intermediates, materialize
from cinelake.sources.tables import read_tables


def _normalized(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    nodes, edges = read_tables(spark, source_dir, "kg_nodes", "kg_edges")
    return g.kg_normalize_nodes(nodes), g.kg_normalize_edges(edges)


Graph = tuple[DataFrame, DataFrame]


def resolve(spark: SparkSession, source_dir: str, built: Graph | None = None) -> Graph:
    """Resolved nodes (written once) and resolved edges (a plan over them).

    `built` is a graph resolved before, such as `load_built_graph` gives; it is used as it stands.
    Resolving nodes needs the role counts, a full pass over the edges; the
    resolved nodes are then read by both edge-end lookups and by most graph
    queries, so they are written once instead of recomputed per use.
    """
    if built is not None:
        return built
    nodes, edges = _normalized(spark, source_dir)
    resolved = materialize(g.kg_resolve_nodes(nodes, g.kg_role_counts(edges)))
    return resolved, g.kg_resolve_edges(edges, resolved)


def _resolved_materialized(spark: SparkSession, source_dir: str, built: Graph | None) -> Graph:
    if built is not None:
        return built
    nodes, edges = resolve(spark, source_dir)
    return nodes, materialize(edges)


def normalize_nodes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return _normalized(spark, source_dir)[0]


def normalize_edges_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return _normalized(spark, source_dir)[1]


def role_counts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return g.kg_role_counts(_normalized(spark, source_dir)[1])


def resolve_nodes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    nodes, edges = _normalized(spark, source_dir)
    return g.kg_resolve_nodes(nodes, g.kg_role_counts(edges))


def resolve_edges_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return resolve(spark, source_dir)[1]


def _store(
    spark: SparkSession, job: str, raw_nodes: DataFrame, raw_edges: DataFrame, root: str | None
) -> dict[str, DataFrame]:
    """Resolve a raw graph once and write its node and edge tables as one run."""
    nodes, edges = g.kg_normalize_nodes(raw_nodes), g.kg_normalize_edges(raw_edges)
    with intermediates(spark, root) as keep:
        resolved = keep(g.kg_resolve_nodes(nodes, g.kg_role_counts(edges)))
        return publish_tables(
            spark, job, {"nodes": resolved, "edges": g.kg_resolve_edges(edges, resolved)}, root
        )


def _row_counts(written: dict[str, DataFrame]) -> DataFrame:
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("graph_table"), "row_count")
        for name, df in written.items()
    ]
    return counts[0].unionByName(counts[1])


def build_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Resolve the raw exports once and write the node and edge tables as one run."""
    return _row_counts(_store(spark, "kg_build", *read_tables(spark, source_dir, "kg_nodes", "kg_edges"), root))


def collaboration_steps_job(
    spark: SparkSession, source_dir: str, center: str | None = None, root: str | None = None
) -> DataFrame:
    """Steps in shared films from one person, by default the most connected actor, to all others.

    Every pass of the search reads a copy of the resolved edges that lives as long as the job.
    """
    nodes, edges = _normalized(spark, source_dir)
    with intermediates(spark, root) as keep:
        edges = keep(g.kg_resolve_edges(edges, keep(g.kg_resolve_nodes(nodes, g.kg_role_counts(edges)))))
        if center is None:
            top = g.kg_top_people(g.kg_person_stats(edges), "actor", 1).first()
            center = top["node_id"] if top else ""
        steps = collaboration_steps(edges, center, keep)
        return publish_tables(spark, "kg_collaboration_steps", {"steps": steps}, root)["steps"]


def assemble_nodes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw graph's nodes, from the catalogue and community tables."""
    return graph_assembly.assemble_nodes(*read_tables(
        spark, source_dir, "film_catalog", "film_genres", "film_cast", "film_directors", "film_companies", "accounts"
    ))


def assemble_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the raw graph's nodes and edges as one run, from the source tables; returns the edges."""
    edges = graph_assembly.assemble_edges(*read_tables(
        spark, source_dir, "film_catalog", "film_genres", "film_cast", "film_directors", "film_companies",
        "film_reviews", "accounts",
    ))
    tables = {"nodes": assemble_nodes_query(spark, source_dir), "edges": edges}
    return publish_tables(spark, "kg_assemble", tables, root)["edges"]


# Queries over the graph resolve the folder's exports, unless they are given a graph built before.


def person_stats_query(spark: SparkSession, source_dir: str, built: Graph | None = None) -> DataFrame:
    return g.kg_person_stats(resolve(spark, source_dir, built)[1])


def adjacency_query(spark: SparkSession, source_dir: str, built: Graph | None = None) -> DataFrame:
    return g.kg_adjacency(resolve(spark, source_dir, built)[1])


def filter_nodes_query(spark: SparkSession, source_dir: str, built: Graph | None = None, **view) -> DataFrame:
    nodes, edges = resolve(spark, source_dir, built)
    return g.kg_filter_nodes(nodes, g.kg_person_stats(edges), **view)


def top_films_query(spark: SparkSession, source_dir: str, built: Graph | None = None, **ranges) -> DataFrame:
    return g.kg_top_films(resolve(spark, source_dir, built)[0], **ranges)


def top_people_query(
    spark: SparkSession, source_dir: str, role: str = "actor", limit: int = 48, built: Graph | None = None
) -> DataFrame:
    return g.kg_top_people(g.kg_person_stats(resolve(spark, source_dir, built)[1]), role, limit)


def hub_graph_query(
    spark: SparkSession, source_dir: str, kind: str | None = "movie", built: Graph | None = None, **view
) -> DataFrame:
    nodes, edges = resolve(spark, source_dir, built)
    return g.kg_hub_graph(nodes, g.kg_person_stats(edges), kind, **view)


def one_hop_query(
    spark: SparkSession, source_dir: str, centers: DataFrame | None = None, built: Graph | None = None
) -> DataFrame:
    """One-hop neighbourhoods; by default every resolved node is a centre."""
    nodes, edges = _resolved_materialized(spark, source_dir, built)
    every_node = centers is None and built is None  # edges resolved here only join nodes resolved here
    if centers is None:
        centers = nodes.select("node_id")
    return g.kg_one_hop(g.kg_adjacency(edges), centers, every_node)


def ego_graph_query(
    spark: SparkSession, source_dir: str, centers: DataFrame | None = None, built: Graph | None = None, **view
) -> DataFrame:
    """Ego graphs; by default every resolved node is a centre."""
    nodes, edges = _resolved_materialized(spark, source_dir, built)
    every_node = centers is None and built is None
    if centers is None:
        centers = nodes.select("node_id")
    return g.kg_ego_graph(nodes, edges, g.kg_person_stats(edges), centers, every_node=every_node, **view)


def node_scores_query(spark: SparkSession, source_dir: str, built: Graph | None = None) -> DataFrame:
    nodes, edges = resolve(spark, source_dir, built)
    return g.kg_node_scores(nodes, g.kg_person_stats(edges))


def from_catalog_query(spark: SparkSession, source_dir: str) -> DataFrame:
    films, genres, directors = read_tables(spark, source_dir, "film_catalog", "film_genres", "film_directors")
    details = (
        catalog.catalog_snapshot(films.select("film_id", "title"))
        .join(catalog.joined_names(genres, "genre_name", "genres"), "film_id", "left")
        .join(catalog.joined_names(directors, "director_name", "directors"), "film_id", "left")
    )
    return g.kg_from_catalog(details)


def load_built_graph(spark: SparkSession, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The resolved (nodes, edges) of the newest committed graph build, for the graph queries.

    Given as `built=` to the graph queries, it answers every filter, top list, hub,
    one-hop and ego query from the stored copy.
    """
    location = current_location(spark, "kg_build", root)
    if location is None:
        raise FileNotFoundError("no committed graph build; run build_job first")
    return spark.read.parquet(f"{location}/nodes"), spark.read.parquet(f"{location}/edges")


def build_from_csv_job(
    spark: SparkSession,
    source_dir: str,
    nodes_path: str | None = None,
    edges_path: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """The graph build fed by CSV exports, as the graph viewer receives them.

    Without paths, the folder's graph tables are exported first. Node order
    in the files decides 'first row' during resolution. Writes the resolved
    tables as one run and returns their row counts.
    """
    nodes_path = nodes_path or export_table(spark, source_dir, "kg_nodes", root)
    edges_path = edges_path or export_table(spark, source_dir, "kg_edges", root)
    node_records, edge_records = read_kg_csv(spark, nodes_path, edges_path)
    return _row_counts(_store(
        spark, "kg_build_from_csv", g.kg_nodes_from_records(node_records), g.kg_edges_from_records(edge_records), root
    ))
