"""Exact order statistics of one numeric column without gathering it in one task.

Spark's exact `median` and `percentile` keep every distinct value of a group in
one aggregation buffer. Here an approximate quantile sketch first brackets
the wanted rank; one pass then counts the rows below the bracket, and only
the rows inside it (a small slice of the table, set by the sketch's accuracy)
are sorted to read off the exact value. If the bracket misses the rank, it is
widened and the pass repeats; with a wide enough bracket this is a plain sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ACCURACY = 20_000


def _brackets(values: DataFrame, col: str, ranks: list[int], n: int, margin: float):
    """Sketch bracket and likeliest value (lo, value, hi) of each rank, from one approximate-quantile pass.

    A bound at the very ends (p = 0 or 1) is open, so the bracket covers the tail.
    """
    ps = []
    for rank in ranks:
        p = (rank + 0.5) / n
        ps += [max(0.0, p - margin), p, min(1.0, p + margin)]
    bounds = values.agg(F.percentile_approx(col, ps, _ACCURACY).alias("b")).first()["b"]
    out = []
    for i in range(len(ranks)):
        (lo_p, _, hi_p), (lo, guess, hi) = ps[3 * i:3 * i + 3], bounds[3 * i:3 * i + 3]
        out.append((None if lo_p == 0.0 else lo, guess, None if hi_p == 1.0 else hi))
    return out


def _inside(x, lo, hi):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (x >= F.lit(lo))
    if hi is not None:
        cond = cond & (x <= F.lit(hi))
    return cond


def order_statistics(df: DataFrame, col: str, ranks: list[int], n: int | None = None) -> list[float]:
    """Exact values at the given zero-based ascending ranks of a non-null numeric column.

    One sketch pass brackets every rank and one counting pass places every
    rank inside its bracket; only the rows of each bracket are then sorted. A
    bracket that misses its rank is widened and retried.
    """
    values = df.select(F.col(col).cast("double").alias(col)).filter(F.col(col).isNotNull())
    if n is None:
        n = values.count()
    if any(r < 0 or r >= n for r in ranks):
        raise ValueError(f"ranks must lie in 0..{n - 1}")
    x = F.col(col)
    result: dict[int, float] = {}
    pending, margin = sorted(set(ranks)), 4.0 / _ACCURACY
    while pending:
        brackets = _brackets(values, col, pending, n, margin)
        counts = values.agg(*[
            agg
            for i, (lo, guess, hi) in enumerate(brackets)
            for agg in (
                F.count_if(x < F.lit(lo) if lo is not None else F.lit(False)).alias(f"below_{i}"),
                F.count_if(_inside(x, lo, hi)).alias(f"inside_{i}"),
                F.count_if(x < guess).alias(f"less_{i}"),
                F.count_if(x <= guess).alias(f"upto_{i}"),
            )
        ]).first()
        missed = []
        for i, rank in enumerate(pending):
            lo, guess, hi = brackets[i]
            if counts[f"less_{i}"] <= rank < counts[f"upto_{i}"]:  # always so for a value that many rows share
                result[rank] = float(guess)
                continue
            below, within = counts[f"below_{i}"], counts[f"inside_{i}"]
            if below <= rank < below + within:
                row = values.filter(_inside(x, lo, hi)).orderBy(x.asc()).offset(rank - below).limit(1).first()
                result[rank] = float(row[col])
            else:
                missed.append(rank)
        pending, margin = missed, margin * 8
    return [result[r] for r in ranks]


def exact_median(df: DataFrame, col: str, n: int) -> float:
    """Middle value, or the mean of the two middle values when n is even; 0.0 for no rows."""
    if n == 0:
        return 0.0
    lo_rank, hi_rank = (n - 1) // 2, n // 2
    if lo_rank == hi_rank:
        return order_statistics(df, col, [lo_rank], n)[0]
    a, b = order_statistics(df, col, [lo_rank, hi_rank], n)
    return (a + b) / 2
