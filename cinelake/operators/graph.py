"""The film knowledge graph: cleaning, id resolution, and neighbourhood queries.

The raw export shares one id space across node types (a film and a person may
both be '862'), writes films as '862.0' or ' 862', and repeats nodes. The
build normalises ids, settles each id group into distinct resolved nodes, and
rewrites edge ends by the role each end plays. All steps are joins and
aggregations keyed by id; no step gathers a neighbourhood into one task.

Graph queries (filters, top lists, hubs, one-hop and ego graphs) run over the
resolved tables. Genre and popular film nodes touch a large share of edges, so
the ego graph never pairs members with each other: the centres at an edge's own
ends need no search, and the few edges that may have others look them up through
their lower-degree end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import is_finite, split_pieces, trim_unicode_space
from cinelake.operators.ranking import top_ranked
from cinelake.sources.lake import materialize

NODE_TYPES = ["Movie", "Person", "Company", "Genre", "User"]
RELATIONS = ["ACTED_IN", "DIRECTED", "HAS_GENRE", "PRODUCED_BY", "RATED"]
PERSON_RELS = ["ACTED_IN", "DIRECTED"]

# Suffixes that split an id shared by a film, a person and a company.
MOVIE_SUFFIX, PERSON_SUFFIX, COMPANY_SUFFIX = "__kg_mv", "__kg_pe", "__kg_co"

# Virtual hub nodes of the viewer's overview and their link to members.
HUB_IDS = {"movie": "__kg_hub_movie__", "actor": "__kg_hub_actor__",
           "director": "__kg_hub_director__"}
HUB_REL, HUB_WEIGHT = "__VIRTUAL__", 0.2

DEFAULT_SHOW = {"movie": True, "actor": True, "director": True, "genre": True,
                "company": True, "user": False}


def normalize_id(col: Column) -> Column:
    """Trim Unicode white space; plain decimals become the nearest integer, halves up.

    'user_' and 'user-' ids (any case) stay as they are, as does anything else
    that is not an optional '-', digits and optional '.digits' ('1e3' stays).
    """
    s = trim_unicode_space(col)
    parts = r"^-?0*([0-9]+)(?:\.([0-9]+))?$"
    whole, fraction = F.regexp_extract(s, parts, 1), F.regexp_extract(s, parts, 2)
    negative = s.startswith("-")
    # Ids are rounded as text, as long ones don't fit a double or a bigint.
    away = F.when(negative, fraction.rlike("^(5[0-9]*[1-9]|[6-9])")).otherwise(fraction.rlike("^[5-9]"))
    size = F.when(away, (whole.try_cast("decimal(37,0)") + 1).cast("string")).otherwise(whole)
    rounded = F.when(negative & (size != "0"), F.concat(F.lit("-"), size)).otherwise(size)
    return F.coalesce(
        F.when(s.rlike("^[1-9][0-9]*$"), s)
        .when(s.rlike(r"^[1-9][0-9]*\.0+$"), F.substring_index(s, ".", 1))
        .when(s.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), rounded),
        s,
    )


# ------------------------------------------------------------------ build

def kg_normalize_nodes(nodes: DataFrame) -> DataFrame:
    """Nodes with normalised ids and trimmed types.

    Rows with a null or empty id or type are dropped; a type that is only
    white space, like any unknown type, stays until resolution.
    """
    nid = normalize_id(F.col("node_id"))
    ntype = trim_unicode_space(F.col("node_type"))
    # A normalised id is empty exactly when its trimmed text is, so the test
    # needs only the trim; the full normalisation runs once, in the projection.
    return nodes.filter(
        F.col("node_id").isNotNull() & (trim_unicode_space(F.col("node_id")) != "")
        & F.col("node_type").isNotNull() & (F.col("node_type") != "")
    ).select(
        nid.alias("node_id"),
        F.col("node_id").alias("raw_id"),
        "label",
        ntype.alias("node_type"),
        "size_score",
        "year",
        "vote_average",
        "seq",
    )


def kg_normalize_edges(edges: DataFrame) -> DataFrame:
    """Edges with normalised ends and a known, trimmed relation; empty ends are dropped."""
    src, dst = normalize_id(F.col("source")), normalize_id(F.col("target"))
    rel = trim_unicode_space(F.col("rel"))
    present = [trim_unicode_space(F.col(c)) != "" for c in ("source", "target")]
    return edges.filter(rel.isin(*RELATIONS) & present[0] & present[1]).select(
        src.alias("source"), dst.alias("target"), rel.alias("rel"), "weight", "edge_desc"
    )


def _end_roles(edges: DataFrame) -> DataFrame:
    """Both ends of every edge as (id, person_use, film_use)."""
    rel = F.col("rel")
    return edges.select(
        F.explode(F.array(
            F.struct(F.col("source").alias("id"), rel.isin(*PERSON_RELS).alias("ps"),
                     rel.isin("HAS_GENRE", "PRODUCED_BY").alias("mv")),
            F.struct(F.col("target").alias("id"), F.lit(False).alias("ps"),
                     rel.isin("ACTED_IN", "DIRECTED", "RATED").alias("mv")),
        )).alias("end")
    ).select("end.*")


def kg_role_counts(edges: DataFrame) -> DataFrame:
    """Per id: uses at the person end (ps) and at the film end (mv) of normalised edges.

    Ends with neither use are dropped before the shuffle, and the count is
    combined map-side, so a hub id never lands as raw rows on one task.
    """
    ends = _end_roles(edges).filter(F.col("ps") | F.col("mv"))
    return ends.groupBy("id").agg(
        F.count_if("ps").alias("ps"), F.count_if("mv").alias("mv")
    )


def _first_of(type_name: str | None) -> Column:
    """Earliest (lowest seq) row of one type in the id group, or of any type for None."""
    row = F.struct("seq", "node_type", "label", "size_score", "year", "vote_average")
    if type_name is None:
        return F.min(row)
    return F.min(F.when(F.col("node_type") == type_name, row))


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _number(text: Column) -> Column:
    """Trimmed text as a finite number, else null."""
    t = trim_unicode_space(text)
    v = F.when(t.rlike(_NUMBER), t.try_cast("double"))
    return F.when(is_finite(v), v)


def kg_resolve_nodes(nodes: DataFrame, role_counts: DataFrame) -> DataFrame:
    """Resolve normalised nodes into unique node ids.

    Per id group (first = lowest seq): with at most one valid type, the first
    row decides (and an invalid first row loses the id); with only Genre and
    User, the first User wins; otherwise the first Person, Movie and Company
    are kept. A Person beside a Movie is split by the role counts: ps > mv
    keeps the id for the person and suffixes the film, else the reverse. A
    Company beside either is suffixed.
    """
    groups = nodes.groupBy("node_id").agg(
        _first_of(None).alias("first"),
        *[_first_of(t).alias(t.lower()) for t in NODE_TYPES],
    )
    # The number of valid types present is the number of types with a first row.
    n_valid = sum(F.col(t.lower()).isNotNull().cast("int") for t in NODE_TYPES)
    groups = groups.withColumn("n_valid", n_valid)
    counts = role_counts.select(F.col("id").alias("node_id"), "ps", "mv")
    g = groups.join(counts, "node_id", "left")
    raw = F.col("node_id")
    has_p, has_m = F.col("person").isNotNull(), F.col("movie").isNotNull()
    both = has_p & has_m
    person_wins = F.coalesce(F.col("ps"), F.lit(0)) > F.coalesce(F.col("mv"), F.lit(0))
    only_genre_user = (F.col("n_valid") == 2) & F.col("genre").isNotNull() & F.col("user").isNotNull()

    def keep(row: Column, resolved: Column, cond: Column) -> Column:
        return F.when(cond, F.struct(resolved.alias("resolved"), row.alias("row")))

    single = F.col("n_valid") <= 1
    many = ~single & ~only_genre_user
    candidates = F.array(
        keep(F.col("first"), raw, single & F.col("first.node_type").isin(*NODE_TYPES)),
        keep(F.col("user"), raw, only_genre_user),
        keep(F.col("person"),
             F.when(both & ~person_wins, F.concat(raw, F.lit(PERSON_SUFFIX))).otherwise(raw),
             many & has_p),
        keep(F.col("movie"),
             F.when(both & person_wins, F.concat(raw, F.lit(MOVIE_SUFFIX))).otherwise(raw),
             many & has_m),
        keep(F.col("company"),
             F.when(has_p | has_m, F.concat(raw, F.lit(COMPANY_SUFFIX))).otherwise(raw),
             many & F.col("company").isNotNull()),
    )
    kept = g.select(raw.alias("raw_id"), F.explode(candidates).alias("c")).filter(
        F.col("c").isNotNull()
    )
    node_id = F.col("c.resolved")
    label = F.col("c.row.label")
    size = F.col("c.row.size_score")
    return kept.select(
        node_id.alias("node_id"),
        "raw_id",
        F.col("c.row.node_type").alias("node_type"),
        trim_unicode_space(F.when(label.isNull() | (label == ""), node_id).otherwise(label)).alias("label"),
        F.when(size.isNull() | F.isnan(size), F.lit(0.0))
        .otherwise(F.greatest(size, F.lit(0.0))).alias("size_score"),
        _number(F.col("c.row.year")).try_cast("int").alias("year"),
        _number(F.col("c.row.vote_average")).alias("vote_average"),
    )


def _end_lookup(resolved: DataFrame) -> DataFrame:
    """Per normalised id: its split ids by role, and whether the bare id is a node."""
    t = F.col("node_type")
    split = F.col("node_id") != F.col("raw_id")
    return resolved.groupBy(F.col("raw_id").alias("end")).agg(
        F.max(F.when(split & (t == "Person"), F.col("node_id"))).alias("as_person"),
        F.max(F.when(split & (t == "Movie"), F.col("node_id"))).alias("as_film"),
        F.max(F.when(split & (t == "Company"), F.col("node_id"))).alias("as_company"),
        F.max(~split).alias("bare"),
    )


def _resolve_end(end: Column, role: Column) -> Column:
    """The resolved id of an edge end, by role; null when it names no node."""
    by_role = (
        F.when(role == "person", F.col("as_person"))
        .when(role == "film", F.col("as_film"))
        .when(role == "company", F.col("as_company"))
    )
    return F.coalesce(by_role, F.when(F.col("bare"), end))


def kg_resolve_edges(edges: DataFrame, resolved: DataFrame) -> DataFrame:
    """Rewrite normalised edges onto resolved ids by role; drop edges with a missing end.

    Person ends (source of ACTED_IN, DIRECTED) take the split person id, film
    ends (target of ACTED_IN, DIRECTED, RATED; source of HAS_GENRE,
    PRODUCED_BY) the split film id, and a PRODUCED_BY target the split company
    id. One id-keyed lookup per end does both the rewrite and the existence
    check, so each end costs one join.
    """
    rel = F.col("rel")
    source_role = (
        F.when(rel.isin(*PERSON_RELS), "person")
        .when(rel.isin("HAS_GENRE", "PRODUCED_BY"), "film")
        .otherwise("other")
    )
    target_role = (
        F.when(rel.isin("ACTED_IN", "DIRECTED", "RATED"), "film")
        .when(rel == "PRODUCED_BY", "company")
        .otherwise("other")
    )
    lookup = _end_lookup(resolved)
    step = edges.select("source", "target", "rel", "weight", "edge_desc",
                        source_role.alias("source_role"), target_role.alias("target_role"))
    step = (
        step.join(lookup, step["source"] == lookup["end"], "inner")
        .withColumn("source", _resolve_end(F.col("source"), F.col("source_role")))
        .filter(F.col("source").isNotNull())
        .select("source", "target", "rel", "weight", "edge_desc", "target_role")
    )
    step = (
        step.join(lookup, step["target"] == lookup["end"], "inner")
        .withColumn("target", _resolve_end(F.col("target"), F.col("target_role")))
        .filter(F.col("target").isNotNull())
    )
    desc = trim_unicode_space(F.col("edge_desc"))
    return step.select(
        "source", "target", "rel",
        F.when(is_finite(F.col("weight")), F.col("weight")).otherwise(F.lit(1.0)).alias("weight"),
        F.coalesce(desc, F.lit("")).alias("edge_desc"),
    )


# ---------------------------------------------------------------- queries

def kg_person_stats(edges: DataFrame) -> DataFrame:
    """Per credited person: acts, directs, and the number of credit edges (parallel ones count)."""
    credits = edges.filter(F.col("rel").isin(*PERSON_RELS))
    return credits.groupBy(F.col("source").alias("node_id")).agg(
        F.bool_or(F.col("rel") == "ACTED_IN").alias("is_actor"),
        F.bool_or(F.col("rel") == "DIRECTED").alias("is_director"),
        F.count(F.lit(1)).alias("ties"),
    )


def kg_adjacency(edges: DataFrame) -> DataFrame:
    """Every edge from both ends: (source -> target, 'out') and (target -> source, 'in')."""
    sides = F.array(
        F.struct(F.col("source").alias("node"), F.col("target").alias("neighbour"),
                 F.lit("out").alias("direction")),
        F.struct(F.col("target").alias("node"), F.col("source").alias("neighbour"),
                 F.lit("in").alias("direction")),
    )
    return edges.select(F.explode(sides).alias("s"), "rel", "weight", "edge_desc").select(
        "s.node", "s.neighbour", "s.direction", "rel", "weight", "edge_desc"
    )


def _ordered(pair: tuple[float, float]) -> tuple[float, float]:
    lo, hi = pair
    return (hi, lo) if lo > hi else (lo, hi)


def _in_range(col: Column, pair: tuple[float, float]) -> Column:
    lo, hi = _ordered(pair)
    return col.isNull() | ((col >= F.lit(lo)) & (col <= F.lit(hi)))


def _person_shows(is_actor: Column, is_director: Column, show: dict[str, bool]) -> Column:
    actor_on, director_on = F.lit(show["actor"]), F.lit(show["director"])
    return (
        F.when(is_actor & is_director, actor_on | director_on)
        .when(is_director, director_on)
        .otherwise(actor_on)
    )


def kg_filter_nodes(
    nodes: DataFrame,
    person_stats: DataFrame,
    show: dict[str, bool] | None = None,
    vote: tuple[float, float] = (0, 10),
    year: tuple[int, int] = (1980, 2020),
) -> DataFrame:
    """Resolved nodes visible under the type switches and the film rating and year ranges.

    Null ratings and years pass the ranges; reversed ranges are swapped. A
    person with no credit counts as an actor.
    """
    show = {**DEFAULT_SHOW, **(show or {})}
    stats = person_stats.select("node_id", "is_actor", "is_director")
    joined = nodes.join(stats, "node_id", "left").select(
        "node_id", "node_type", "label", "size_score", "year", "vote_average",
        F.coalesce(F.col("is_actor"), F.lit(False)).alias("is_actor"),
        F.coalesce(F.col("is_director"), F.lit(False)).alias("is_director"),
    )
    t = F.col("node_type")
    visible = (
        F.when(t == "Movie", F.lit(show["movie"]) & _in_range(F.col("vote_average"), vote)
               & _in_range(F.col("year"), year))
        .when(t == "Person", _person_shows(F.col("is_actor"), F.col("is_director"), show))
        .when(t == "Genre", F.lit(show["genre"]))
        .when(t == "Company", F.lit(show["company"]))
        .when(t == "User", F.lit(show["user"]))
        .otherwise(F.lit(False))
    )
    return joined.filter(visible)


def kg_top_films(
    nodes: DataFrame,
    vote: tuple[float, float] = (0, 10),
    year: tuple[int, int] = (1980, 2020),
    limit: int = 48,
) -> DataFrame:
    """Most prominent film nodes within the ranges, by size score."""
    films = nodes.filter(
        (F.col("node_type") == "Movie") & _in_range(F.col("vote_average"), vote)
        & _in_range(F.col("year"), year)
    )
    top = top_ranked(films, [F.col("size_score").desc(), F.col("node_id").asc()], limit)
    return top.select("rank", "node_id", "label", "size_score", "year", "vote_average")


def kg_top_people(person_stats: DataFrame, role: str = "actor", limit: int = 48) -> DataFrame:
    """Most connected actors or directors; ties count both kinds of credit."""
    if role not in ("actor", "director"):
        raise ValueError("role is 'actor' or 'director'")
    flag = "is_actor" if role == "actor" else "is_director"
    people = person_stats.filter(F.col(flag))
    top = top_ranked(people, [F.col("ties").desc(), F.col("node_id").asc()], limit)
    return top.select("rank", "node_id", "ties", "is_actor", "is_director")


_HUB_COLUMNS = ["element", "node_id", "source", "target", "rel", "weight"]


def _hub_node(spark, kind: str) -> DataFrame:
    return spark.createDataFrame(
        [("node", HUB_IDS[kind], None, None, None, None)],
        "element string, node_id string, source string, target string, rel string, weight double",
    )


def kg_hub_graph(
    nodes: DataFrame,
    person_stats: DataFrame,
    kind: str | None = None,
    show: dict[str, bool] | None = None,
    vote: tuple[float, float] = (0, 10),
    year: tuple[int, int] = (1980, 2020),
) -> DataFrame:
    """The viewer's hub view: three bare hubs, or one hub linked to its top 48 members.

    For actor and director hubs the person switches apply after the cut of 48.
    """
    spark = nodes.sparkSession
    show = {**DEFAULT_SHOW, **(show or {})}
    if kind is None:
        out = _hub_node(spark, "movie")
        for k in ("actor", "director"):
            out = out.unionByName(_hub_node(spark, k))
        return out
    if kind == "movie":
        members = kg_top_films(nodes, vote, year, 48).select("node_id")
    elif kind in ("actor", "director"):
        top = kg_top_people(person_stats, kind, 48)
        members = top.filter(_person_shows(F.col("is_actor"), F.col("is_director"), show)).select("node_id")
    else:
        raise ValueError("kind is None, 'movie', 'actor' or 'director'")
    hub = HUB_IDS[kind]
    # Each member gives its node row and its hub edge in one pass over the top list.
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    rows = F.array(
        F.struct(F.lit("node").alias("element"), F.col("node_id").alias("node_id"),
                 none_s.alias("source"), none_s.alias("target"), none_s.alias("rel"),
                 none_d.alias("weight")),
        F.struct(F.lit("edge").alias("element"), none_s.alias("node_id"), F.lit(hub).alias("source"),
                 F.col("node_id").alias("target"), F.lit(HUB_REL).alias("rel"),
                 F.lit(HUB_WEIGHT).alias("weight")),
    )
    member_rows = members.select(F.inline(rows))
    return _hub_node(spark, kind).unionByName(member_rows)


def kg_one_hop(adjacency: DataFrame, centers: DataFrame, every_node: bool = False) -> DataFrame:
    """Each centre with itself and its distinct neighbours in either direction, unfiltered.

    `every_node` says that the centres include all nodes of the adjacency, so none is looked up.
    Repeats are removed from pairs without direction, as both directions of an edge come
    from one row and so meet before the shuffle.
    """
    c = centers.select(F.col(centers.columns[0]).alias("center")).distinct()
    links = adjacency.select(F.col("node").alias("center"), F.col("neighbour").alias("node_id"))
    if not every_node:
        links = c.join(links, "center")
    center, node = F.col("center"), F.col("node_id")
    turned = F.coalesce(center > node, F.lit(False))
    pairs = links.filter(~center.eqNullSafe(node)).groupBy(
        F.when(turned, node).otherwise(center).alias("low"), F.when(turned, center).otherwise(node).alias("high")
    ).agg(F.bool_or(~turned).alias("from_low"), F.bool_or(turned).alias("from_high"))

    def link(start: str, end: str) -> Column:
        return F.when(F.col(f"from_{start}"), F.struct(F.col(start).alias("center"), F.col(end).alias("node_id")))

    neighbours = pairs.select(F.inline(F.array_compact(F.array(link("low", "high"), link("high", "low")))))
    return c.select("center", F.col("center").alias("node_id")).unionByName(neighbours)


def _double_ids(edges: DataFrame) -> DataFrame:
    """Ids that stand both at a film end and at the other end of edges.

    Every relation joins a film with something else, so these are few: self-loops
    and edges onto an id that several types share. Three nodes that are all joined
    to each other include at least one, as two roles can't alternate around three.
    """
    film_first = F.coalesce(F.col("rel").isin("HAS_GENRE", "PRODUCED_BY"), F.lit(False))
    as_film = film_first == (F.col("direction") == "out")
    return (
        kg_adjacency(edges).groupBy(F.col("node").alias("node_id"))
        .agg(F.bool_or(as_film).alias("film"), F.bool_and(as_film).alias("only_film"))
        .filter(F.col("film") & ~F.col("only_film")).select("node_id")
    )


def kg_ego_graph(
    nodes: DataFrame,
    edges: DataFrame,
    person_stats: DataFrame,
    centers: DataFrame,
    relations: dict[str, bool] | None = None,
    show: dict[str, bool] | None = None,
    vote: tuple[float, float] = (0, 10),
    year: tuple[int, int] = (1980, 2020),
    every_node: bool = False,
) -> DataFrame:
    """Filtered one-hop members per centre, and every enabled edge among them.

    An edge belongs to centre C when both ends are members of C. Centres that are
    an end of the edge are known from the edge itself. Any other centre is joined to
    both ends, which takes an id in two roles (see `_double_ids`), so only edges near
    such ids are searched: through the end that fewer centres have as a member, for
    centres that have the other end too. Edges with an end that no centre has drop out
    first, so a few centres cost little. `every_node` is that of `kg_one_hop`.
    """
    rel_on = {r: True for r in RELATIONS}
    rel_on.update(relations or {})
    enabled = [r for r in RELATIONS if rel_on[r]]
    visible = kg_filter_nodes(nodes, person_stats, show, vote, year).select("node_id")
    members = materialize(
        kg_one_hop(kg_adjacency(edges), centers, every_node).join(visible, "node_id", "left_semi")
    )

    double = materialize(_double_ids(edges))

    def marked(rows: DataFrame, column: str, mark: str) -> DataFrame:
        return rows.join(double.select(F.col("node_id").alias(column), F.lit(True).alias(mark)), column, "left")

    spread = marked(
        marked(members, "center", "double_center").groupBy("node_id").agg(
            F.count(F.lit(1)).alias("centers"),
            F.bool_or(F.col("center") == F.col("node_id")).alias("is_center"),
            (F.count("double_center") > 0).alias("by_double"),
        ),
        "node_id", "double",
    ).withColumn("double", F.col("double").isNotNull())
    picked = edges.filter(F.col("rel").isin(*enabled)).select("source", "target", "rel", "weight")
    for end in ("source", "target"):
        picked = picked.join(spread.select(*[
            F.col(c).alias(end if c == "node_id" else f"{end}_{c}") for c in spread.columns
        ]), end)
    shared = materialize(picked)

    source, target = F.col("source"), F.col("target")
    at_ends = shared.select(
        F.explode(F.array_compact(F.array(
            F.when(F.col("source_is_center"), source),
            F.when(F.col("target_is_center") & (source != target), target),
        ))).alias("center"),
        "source", "target", "rel", "weight",
    )
    via_source = F.col("source_centers") <= F.col("target_centers")
    searched = materialize(shared.filter(
        F.col("source_double") | F.col("target_double") | (F.col("source_by_double") & F.col("target_by_double"))
    ).select(
        "source", "target", "rel", "weight",
        F.when(via_source, source).otherwise(target).alias("near"),
        F.when(via_source, target).otherwise(source).alias("far"),
    ))
    around = members.join(
        searched.select(F.explode(F.array("near", "far")).alias("node_id")), "node_id", "left_semi"
    )
    candidates = searched.join(around.select("center", F.col("node_id").alias("near")), "near").filter(
        (F.col("center") != source) & (F.col("center") != target)
    )
    between = candidates.join(
        around.select("center", F.col("node_id").alias("far")), ["center", "far"], "left_semi"
    )
    inside = at_ends.unionByName(between.select(*at_ends.columns))
    rel = F.col("rel")
    edge_rows = inside.select(
        "center", F.lit("edge").alias("element"), F.lit(None).cast("string").alias("node_id"),
        "source", "target", "rel", "weight",
        ((rel == "RATED") & (F.col("weight") < 0.85)).alias("weak"),
    )
    node_rows = members.select(
        "center", F.lit("node").alias("element"), "node_id",
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("target"),
        F.lit(None).cast("string").alias("rel"), F.lit(None).cast("double").alias("weight"),
        F.lit(None).cast("boolean").alias("weak"),
    )
    return node_rows.unionByName(edge_rows)


def kg_node_scores(nodes: DataFrame, person_stats: DataFrame) -> DataFrame:
    """Prominence per node for sizing: film 3 + 28·size, person 3 + min(0.55·ties, 18), fixed others."""
    joined = nodes.join(person_stats, "node_id", "left")
    t = F.col("node_type")
    ties = F.coalesce(F.col("ties"), F.lit(0))
    score = (
        F.when(t == "Movie", F.lit(3.0) + F.lit(28.0) * F.col("size_score"))
        .when(t == "Person", F.lit(3.0) + F.least(F.lit(0.55) * ties, F.lit(18.0)))
        .when(t == "Genre", F.lit(5.0))
        .when(t == "Company", F.lit(4.0))
        .when(t == "User", F.lit(3.0))
    )
    return joined.select(
        "node_id", "node_type", score.alias("score"),
        F.coalesce(F.col("is_actor"), F.lit(False)).alias("is_actor"),
        F.coalesce(F.col("is_director"), F.lit(False)).alias("is_director"),
    )


def kg_from_catalog(details: DataFrame) -> DataFrame:
    """A star per film: its node, one node for the whole director text, one per genre piece."""
    film = F.struct(F.lit("movie").alias("node_type"),
                    F.coalesce(F.col("title"), F.lit("Unknown")).alias("label"),
                    F.lit(None).cast("string").alias("edge_label"))
    director = F.struct(F.lit("director").alias("node_type"), F.col("directors").alias("label"),
                        F.lit("director").alias("edge_label"))
    no_nodes = F.array().cast(
        "array<struct<node_type:string,label:string,edge_label:string>>")
    directors = F.when(F.col("directors").isNotNull() & (F.col("directors") != ""),
                       F.array(director)).otherwise(no_nodes)
    genre_nodes = F.transform(
        F.coalesce(split_pieces(F.col("genres")), F.array().cast("array<string>")),
        lambda g: F.struct(F.lit("genre").alias("node_type"), g.alias("label"),
                           F.lit("genre").alias("edge_label")),
    )
    star = F.concat(F.array(film), directors, genre_nodes)
    return details.select("film_id", F.posexplode(star).alias("position", "n")).select(
        "film_id", F.col("position").cast("int"), "n.node_type", "n.label", "n.edge_label"
    )


# ------------------------------------------------------- CSV export records

def _text_number(text: Column) -> Column:
    """A CSV field read as a number: empty text is 0, unparsable text is NaN."""
    t = trim_unicode_space(text)
    parsed = F.when(t.rlike(_NUMBER), t.try_cast("double"))
    return (
        F.when(t == "", F.lit(0.0))
        .when(t.isin("Infinity", "+Infinity"), F.lit(float("inf")))
        .when(t == "-Infinity", F.lit(float("-inf")))
        .otherwise(F.coalesce(parsed, F.lit(float("nan"))))
    )


def kg_nodes_from_records(records: DataFrame) -> DataFrame:
    """Node CSV records (all text) in the shape of the node table.

    `seq` is the records' own, if they carry one, else their order in the table,
    so 'first row' means first in the export. An unparsable size score counts as 0.
    """
    seq = F.col("seq") if "seq" in records.columns else F.monotonically_increasing_id()
    size = _text_number(F.col("size_score"))
    return records.select(
        "node_id",
        "label",
        F.col("type").alias("node_type"),
        F.when(F.isnan(size), F.lit(0.0)).otherwise(size).alias("size_score"),
        "year",
        "vote_average",
        seq.alias("seq"),
    )


def kg_edges_from_records(records: DataFrame) -> DataFrame:
    """Edge CSV records (all text) in the shape of the edge table.

    An empty weight field is 0; unparsable text becomes NaN, which edge
    resolution turns into weight 1.
    """
    return records.select(
        "source", "target", "rel",
        _text_number(F.col("weight")).alias("weight"),
        F.col("desc").alias("edge_desc"),
    )
