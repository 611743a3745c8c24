"""Quality rules for documents: fixed limits, and outliers among documents of the same kind."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.words import SPACES, WORD, words
from cinelake.sources.lake import materialize

WINDOW = 8
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
KEYS = ("lang", "source")

# The statistics as features, and the least spread each is taken to have. Adding
# words to the divisor draws short texts, whose shares vary most, to the middle.
_DIVISOR = "(n_words + 50)"
FEATURES = {
    f"ln((word_chars + 250) / {_DIVISOR})": 0.1,
    f"sqrt(n_symbols / {_DIVISOR})": 0.07,
    f"sqrt(n_dup_lines / {_DIVISOR})": 0.05,
    f"n_repeat_words / {_DIVISOR}": 0.1,
}
CORE = 0.75  # share of each group's documents that the estimates rest on
TAIL = 1e-9  # share of regular documents that may be rejected
_BINS = 16  # distance classes per doubling


def _bind(value: Column, use) -> Column:
    """`use(value)`, with `value` computed once although `use` refers to it often."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(text_words: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a window of `window` words found twice or more in the text."""

    def covered(places: Column) -> Column:
        steps = F.transform(
            places, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(places, i + 1) - p, F.lit(window)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        same = lambda e, other: F.coalesce(F.get(ordered, other)["h"] == e["h"], F.lit(False))
        found = F.filter(ordered, lambda e, i: same(e, i - 1) | same(e, i + 1))
        return _bind(F.array_sort(F.transform(found, lambda e: e["i"])), covered)

    def by_hash(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_bind(ordered, repeated))

    def windows(each: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(each) - (window - 1))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(each, i, F.lit(window))))
        return F.when(F.size(each) < window, 0).otherwise(_bind(hashes, by_hash))

    return _bind(F.transform(text_words, lambda w: F.xxhash64(w)), windows)


def text_statistics(text: Column) -> Column:
    """A struct of the text's STATISTICS (bigint); all 0 for null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "word_chars": F.length(F.regexp_replace(text, SPACES, "")),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": _bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
    }
    from_words = _bind(words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("r")))
    return _bind(from_words, lambda w: F.struct(*[
        ({"n_words": w["n"], "n_repeat_words": w["r"]} | counts)[name].cast("bigint").alias(name)
        for name in STATISTICS
    ]))


def _chi_square_cdf(x: float, freedom: int) -> float:
    """For an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def _chi_square_quantile(p: float, freedom: int) -> float:
    lo, hi = 0.0, 1000.0
    while hi - lo > 1e-9:
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if _chi_square_cdf(mid, freedom) < p else (lo, mid)
    return hi


def _estimates(rows: DataFrame) -> DataFrame:
    """Per group: mean `m`, and the rows `l` of the lower triangular root of its covariance."""
    spreads, n = list(FEATURES.values()), len(FEATURES)
    found = rows.groupBy(*KEYS).agg(
        F.array(*[F.avg(f"x{i}") for i in range(n)]).alias("m"),
        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}_{j}") for i in range(n) for j in range(i + 1)],
    )
    for i in range(n):  # one row of the root builds on those above it
        for j in range(i + 1):
            rest = F.col(f"c{i}_{j}") - sum((F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)), F.lit(0.0))
            root = F.sqrt(F.greatest(rest, F.lit(0.0)) + spreads[i] ** 2) if i == j else rest / F.col(f"l{j}_{j}")
            found = found.withColumn(f"l{i}_{j}", root)
    return found.select(*KEYS, "m", *[f"l{i}_{j}" for i in range(n) for j in range(i + 1)])


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds `d`, the squared Mahalanobis distance from the row's own group."""
    n = len(FEATURES)
    theirs = estimates.withColumnsRenamed({k: f"_{k}" for k in KEYS})
    same = F.col(KEYS[0]).eqNullSafe(F.col(f"_{KEYS[0]}")) & F.col(KEYS[1]).eqNullSafe(F.col(f"_{KEYS[1]}"))
    joined = rows.join(theirs, same)
    for i in range(n):
        rest = F.col(f"x{i}") - F.get("m", F.lit(i)) - sum((F.col(f"l{i}_{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"z{i}", rest / F.col(f"l{i}_{i}"))
    return joined.withColumn("d", sum(F.col(f"z{i}") * F.col(f"z{i}") for i in range(n))).select(*rows.columns, "d")


def _core(rows: DataFrame) -> DataFrame:
    """The nearest CORE of each group's rows by `d`, to the next distance class."""
    classed = rows.withColumn("_class", F.floor(F.log2(F.col("d") + 1e-6) * _BINS))
    whole, up_to = Window.partitionBy(*KEYS), Window.partitionBy(*KEYS).orderBy("_class")
    limits = (
        classed.groupBy(*KEYS, "_class").agg(F.count("*").alias("n"))
        .withColumns({"_all": F.sum("n").over(whole), "_so_far": F.sum("n").over(up_to)})
        .filter(F.col("_so_far") >= CORE * F.col("_all"))
        .groupBy(*[F.col(k).alias(f"_{k}") for k in KEYS]).agg(F.min("_class").alias("_limit"))
    )
    same = F.col(KEYS[0]).eqNullSafe(F.col(f"_{KEYS[0]}")) & F.col(KEYS[1]).eqNullSafe(F.col(f"_{KEYS[1]}"))
    return classed.join(limits, same).filter("_class <= _limit").select(*rows.columns)


def robust_distance(rows: DataFrame, steps: int = 3, root: str | None = None) -> DataFrame:
    """Adds `d`: each row's squared distance by minimum-covariance-determinant estimates of its group.

    Starting from the rows nearest to the group's medians, each step fits mean
    and covariance to the core and takes as new core the rows nearest by that
    fit, which can only lower the determinant of the covariance. Outliers stay
    outside the core and cannot widen it.
    """
    n, spreads = len(FEATURES), list(FEATURES.values())
    middles = materialize(rows.groupBy(*[F.col(k).alias(f"_{k}") for k in KEYS]).agg(
        F.array(*[F.percentile_approx(f"x{i}", 0.5, 1000) for i in range(n)]).alias("m")
    ), root)
    same = F.col(KEYS[0]).eqNullSafe(F.col(f"_{KEYS[0]}")) & F.col(KEYS[1]).eqNullSafe(F.col(f"_{KEYS[1]}"))
    off = [(F.col(f"x{i}") - F.get("m", F.lit(i))) / spreads[i] for i in range(n)]
    near = rows.join(middles, same).withColumn("d", sum(x * x for x in off)).select(*rows.columns, "d")
    for _ in range(steps):
        estimates = materialize(_estimates(_core(near)), root)
        near = _with_distance(rows, estimates)
    # The core is narrower than the whole group; this factor makes up for it under a normal spread.
    edge = _chi_square_quantile(CORE, n)
    return near.withColumn("d", F.col("d") * (_chi_square_cdf(edge, n + 2) / CORE))


def quality_verdicts(docs: DataFrame, steps: int = 3, root: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, STATISTICS, base_failed and kept for every document, and the columns named by `keep`.

    base_failed: under 20 words, or over 30% of the words repeat. Documents that
    pass are kept unless their features lie too far from other documents of the
    same language and source. Null text has no words and fails; null languages
    and sources are groups of their own. Repeated rows count each time.
    """
    stats = materialize(
        docs.select("doc_id", *KEYS, text_statistics(F.col("text")).alias("s"), *keep)
        .select("doc_id", *KEYS, "s.*", *keep), root,
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = stats.withColumn("base_failed", failed)
    featured = rows.filter("not base_failed").selectExpr("*", *[f"{x} AS x{i}" for i, x in enumerate(FEATURES)])
    limit = _chi_square_quantile(1 - TAIL, len(FEATURES))
    judged = robust_distance(featured, steps, root).withColumn("kept", F.col("d") <= limit)
    rejected = rows.filter("base_failed").withColumn("kept", F.lit(False))
    columns = ["doc_id", *STATISTICS, "base_failed", "kept", *keep]
    return judged.select(*columns).unionByName(rejected.select(*columns))


def passing_documents(docs: DataFrame, root: str | None = None) -> DataFrame:
    """The documents that `quality_verdicts` keeps, with all their columns.

    Documents are stored beside their statistics, so the verdict meets its text without a join.
    """
    stored = docs.select("doc_id", *KEYS, "text", F.struct(*docs.columns).alias("_doc"))
    return quality_verdicts(stored, root=root, keep=("_doc",)).filter("kept").select("_doc.*")
