"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

A tree of centroids is fitted to a bounded sample, and every vector is filed
under a leaf. A query walks the tree best bin first: a priority queue holds the
branches seen so far, and the one whose centroid is nearest is opened next. How
many leaves a query visits is set by calibration: for a sample of queries the
true neighbours are found by brute force, and visits widen until enough of them
lie in the leaves visited.

The first tree is fitted on Spark's driver, so its size has a bound. In a large
table some of its leaves hold very many vectors. Each of them gets a tree of its
own, fitted to its own vectors in a task, so leaves stay small as the table grows.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.sources.lake import materialize

SAMPLE = 50_000  # vectors that the tree is fitted to, at most
CALIBRATION = 256  # queries compared with every vector, at most
BRANCHES = 16
LEAF_ROWS = 400
FULL_LEAF = 20_000  # vectors beyond which a leaf gets a tree of its own
LEAF_SAMPLE = 20_000  # vectors that such a tree is fitted to, about
BLOCK = 4096  # vectors or queries of one leaf that meet in one step
RECALL = 0.97

_PARTS = 1 << 20  # leaves that a leaf's own tree can have
_FOUND = "query_id bigint, vec_id bigint, score double"


@dataclass
class Tree:
    """Nodes by number: the centroids and numbers of a node's children, or its leaf."""

    centroids: list[np.ndarray | None] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0

    def grow(self, vectors: np.ndarray, leaf_size: int, rng: np.random.Generator) -> int:
        node = len(self.leaf)
        self.centroids.append(None)
        self.children.append([])
        self.leaf.append(-1)
        centroids, nearest = _k_means(vectors, BRANCHES, rng) if len(vectors) > leaf_size else (None, None)
        if centroids is None or len(centroids) < 2:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
            return node
        self.centroids[node] = centroids
        self.children[node] = [self.grow(vectors[nearest == c], leaf_size, rng) for c in range(len(centroids))]
        return node

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every unit vector: at each node, down to the nearest centroid."""
        found, todo = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if self.leaf[node] >= 0:
                found[rows] = self.leaf[node]
            elif len(rows):
                nearest = (vectors[rows] @ self.centroids[node].T).argmax(axis=1)
                todo += [(child, rows[nearest == c]) for c, child in enumerate(self.children[node])]
        return found

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first `leaves` leaves in best-bin-first order."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < leaves:
            node = heapq.heappop(queue)[1]
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
                continue
            for near, child in zip((self.centroids[node] @ query).tolist(), self.children[node]):
                heapq.heappush(queue, (-near, child))
        return found


def _fitted(points: np.ndarray, total: int, seed: int) -> Tree:
    """A tree over a sample of `total` vectors, with leaves for about LEAF_ROWS of them."""
    tree = Tree()
    tree.grow(points, max(8, round(LEAF_ROWS * len(points) / total)), np.random.default_rng(seed))
    return tree


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8):
    """Spherical k-means; clusters that come out empty are dropped."""
    centroids = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        used = np.unique(nearest)
        centroids = unit(np.stack([vectors[nearest == c].mean(axis=0) for c in used]))
    nearest = (vectors @ centroids.T).argmax(axis=1)
    used, nearest = np.unique(nearest, return_inverse=True)
    return centroids[used], nearest


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1 (by their largest part first, as squares may overflow or vanish)."""
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
    return scaled / np.maximum(np.sqrt((scaled * scaled).sum(axis=1, keepdims=True)), 1e-300)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as float64 rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_matches(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> pa.RecordBatch:
    """Each query's k nearest of the given unit vectors without itself; ties go to smaller ids.

    The matrix product picks candidates. Its rounding depends on a row's place,
    so their scores are summed anew in a fixed order, which gives equal vectors
    equal scores.
    """
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    at = max(0, len(ids) - k)
    floor = np.partition(rough, at, axis=1)[:, at] - 1e-9
    q, v = np.nonzero((rough >= floor[:, None]) & (rough > -np.inf))
    score = (queries[q] * vectors[v]).sum(axis=1)
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    first = np.searchsorted(q, q)
    top = np.arange(len(q)) - first < k
    return pa.RecordBatch.from_arrays(
        [pa.array(query_ids[q[top]]), pa.array(ids[v[top]]), pa.array(score[top])], ["query_id", "vec_id", "score"]
    )


def usable(vector: Column) -> Column:
    """True for a vector with finite parts, at least one of them not 0."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)


def _enough(needed: list[int], recall: float) -> int | None:
    """The least value that covers `recall` of those needed."""
    return sorted(needed)[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else None


def _true_neighbours(queries: DataFrame, index: DataFrame, k: int) -> tuple[dict[int, np.ndarray], pa.Table]:
    """Unit vectors of the calibration queries, and by brute force their neighbours (query_id, vec_id, leaf)."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION).toArrow()
    if not len(sample):
        return {}, pa.table({"query_id": pa.array([], pa.int64()), "vec_id": [], "leaf": []})
    query_ids, vectors = sample["vec_id"].to_numpy(), unit(matrix(sample["embedding"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, BLOCK) for i in range(0, len(batch), BLOCK)):
                yield best_matches(query_ids, vectors, part["vec_id"].to_numpy(), unit(matrix(part["embedding"])), k)

    truth = _ranked(index.select("vec_id", "embedding").mapInArrow(compare, _FOUND), k)
    truth = truth.join(index.select("vec_id", "leaf"), "vec_id").select("query_id", "vec_id", "leaf").toArrow()
    return dict(zip(query_ids.tolist(), vectors)), truth


def _calibrated_visits(tree: Tree, queries: dict[int, np.ndarray], truth: pa.Table, recall: float) -> int:
    """Leaves a query has to visit for `recall` of the true neighbours of the calibration queries."""
    places = {i: {leaf: place for place, leaf in enumerate(tree.visit(v, tree.leaves), 1)} for i, v in queries.items()}
    needed = [places[q][leaf] for q, leaf in zip(truth["query_id"].to_pylist(), truth["leaf"].to_pylist())]
    return _enough(needed, recall) or 1


def _trees_of_full_leaves(index: DataFrame, seed: int, root: str | None) -> DataFrame:
    """leaf and tree for every leaf with more than FULL_LEAF vectors."""
    full = index.groupBy("leaf").agg(F.count("*").alias("total")).filter(F.col("total") > FULL_LEAF)
    place = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.col("total"))

    def fit(rows: pa.Table) -> pa.Table:
        tree = _fitted(unit(matrix(rows["embedding"])), rows["total"][0].as_py(), seed)
        return pa.table({"leaf": rows["leaf"][:1], "tree": [pickle.dumps(tree)]})

    sampled = index.join(full, "leaf").filter(place < LEAF_SAMPLE)
    return materialize(sampled.groupBy("leaf").applyInArrow(fit, "leaf bigint, tree binary"), root)


def _meet_trees(rows: DataFrame, trees: DataFrame, choose: Callable[[Tree, pa.Table], list[list[int]]]) -> DataFrame:
    """The rows of leaves with a tree, once for every `part` that `choose` gives. A leaf's rows are dealt out in blocks."""
    blocks = rows.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).join(trees.select("leaf"), "leaf")
    left = rows.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    right = left.select(F.col("leaf").alias("of_leaf"), F.col("block").alias("of_block")).distinct()
    right = right.join(trees.withColumnRenamed("leaf", "of_leaf"), "of_leaf")
    kept = ["vec_id", "embedding", "leaf"]

    def run(there: pa.Table, tree: pa.Table) -> pa.Table:
        parts = choose(pickle.loads(tree["tree"][0].as_py()), there)
        return there.select(kept).append_column("parts", pa.array(parts, pa.list_(pa.int64())))

    schema = f"vec_id bigint, embedding {rows.schema['embedding'].dataType.simpleString()}, leaf bigint, parts array<bigint>"
    met = left.groupBy("leaf", "block").cogroup(right.groupBy("of_leaf", "of_block")).applyInArrow(run, schema)
    return met.select(*kept, F.explode("parts").alias("part"))


def _in_parts(rows: DataFrame, trees: DataFrame, choose: Callable[[Tree, pa.Table], list[list[int]]]) -> DataFrame:
    """The rows with leaves numbered through all trees; those of leaves without a tree stay together."""
    whole = rows.join(trees.select("leaf"), "leaf", "left_anti").withColumn("part", F.lit(0))
    leaf = (F.col("leaf") * _PARTS + F.col("part")).alias("leaf")
    return whole.select("vec_id", "embedding", "part", "leaf").unionByName(_meet_trees(rows, trees, choose)).select("vec_id", "embedding", leaf)


def _split_full_leaves(
    index: DataFrame, routed: DataFrame, trees: DataFrame, queries: dict[int, np.ndarray], truth: pa.Table, recall: float, root: str | None
) -> tuple[DataFrame, DataFrame]:
    """Vectors and queries of full leaves, filed and sent on by the leaves' own trees.

    A query visits the same share of the leaves of every such tree, calibrated
    like the visits to the first one.
    """
    index = materialize(_in_parts(index, trees, lambda tree, rows: tree.file(unit(matrix(rows["embedding"])))[:, None].tolist()), root)

    def needed(tree: Tree, rows: pa.Table) -> list[list[int]]:
        """Millionths of the tree's leaves that a query visits up to that of its neighbour."""
        visits = [tree.visit(v, tree.leaves) for v in unit(matrix(rows["embedding"]))]
        return [[-(-1_000_000 * (v.index(part) + 1) // tree.leaves)] for v, part in zip(visits, rows["part"].to_pylist())]

    spark = index.sparkSession
    share = None
    if len(truth):
        asked = [(q, v, queries[q].tolist()) for q, v in zip(truth["query_id"].to_pylist(), truth["vec_id"].to_pylist())]
        asked = spark.createDataFrame(asked, "query_id bigint, neighbour bigint, embedding array<double>")
        filed = index.select(F.col("vec_id").alias("neighbour"), F.floor(F.col("leaf") / _PARTS).alias("leaf"), (F.col("leaf") % _PARTS).alias("part"))
        pairs = asked.join(filed, "neighbour").select(F.col("query_id").alias("vec_id"), "embedding", "leaf", "part")
        share = _enough([r.part for r in _meet_trees(pairs, trees, needed).select("part").collect()], recall)
    share = share or 1_000_000

    def walk(tree: Tree, rows: pa.Table) -> list[list[int]]:
        return [tree.visit(v, -(-share * tree.leaves // 1_000_000)) for v in unit(matrix(rows["embedding"]))]

    return index, materialize(_in_parts(routed, trees, walk), root)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = RECALL, seed: int = 7, root: str | None = None
) -> DataFrame:
    """query_id, rank, vec_id and score (cosine): the k nearest found for every query.

    Both inputs have vec_id and embedding. A query never finds its own id. Null
    ids and vectors that are null, zero, hold null or non-finite parts or differ
    in length from most take no part. Of equal vectors only the k + 1 with the
    smallest ids can be among anyone's k nearest, so the index holds no others.
    """
    narrow = lambda rows: rows.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = narrow(vectors)
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not sizes:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    length, total = sizes[0]["n"], sizes[0]["count"]
    rows = rows.filter(F.size("embedding") == length)
    asked = narrow(queries).filter(F.size("embedding") == length)

    part = min(1.0, SAMPLE / total)
    sampled = rows.filter(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 20)) < int(part * (1 << 20)) + 1)
    points = unit(matrix(sampled.limit(2 * SAMPLE).select("embedding").toArrow()["embedding"])) if total else None
    tree = _fitted(points, total, seed)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.file(unit(matrix(batch["embedding"]))) if len(batch) else []
            yield batch.append_column("leaf", pa.array(leaves, pa.int64()))

    copies = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    distinct = rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    filed = f"vec_id bigint, embedding {rows.schema['embedding'].dataType.simpleString()}, leaf bigint"
    index = materialize(distinct.mapInArrow(file, filed), root)
    trees = _trees_of_full_leaves(index, seed, root)
    split = not trees.isEmpty()
    recall = recall ** 0.5 if split else recall  # of each of the two levels
    calibration, truth = _true_neighbours(asked, index, k)
    visits = _calibrated_visits(tree, calibration, truth, recall)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [tree.visit(v, visits) for v in unit(matrix(batch["embedding"]))] if len(batch) else []
            yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    routed = asked.mapInArrow(walk, filed.replace("leaf bigint", "leaves array<bigint>"))
    routed = materialize(routed.select("vec_id", "embedding", F.explode("leaves").alias("leaf")), root)
    if split:
        index, routed = _split_full_leaves(index, routed, trees, calibration, truth, recall, root)

    # Full leaves and leaves with many queries are dealt out in blocks that all meet each other.
    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    counts = materialize(blocks(index, "_v").join(blocks(routed, "_q"), "leaf"), root)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = routed.join(counts, "leaf").select("leaf", own("_q").alias("qb"), every("_v").alias("vb"), "vec_id", "embedding")
    right = index.join(counts, "leaf").select("leaf", own("_v").alias("vb"), every("_q").alias("qb"), "vec_id", "embedding")

    def search(asking: pa.Table, there: pa.Table) -> pa.Table:
        if not len(asking) or not len(there):
            return pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]).empty_table()
        return pa.Table.from_batches([best_matches(
            asking["vec_id"].to_numpy(), unit(matrix(asking["embedding"])),
            there["vec_id"].to_numpy(), unit(matrix(there["embedding"])), k,
        )])

    keys = ("leaf", "qb", "vb")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, _FOUND)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
