"""Association statistics on daily series: Kendall tau-b, significance, min-max scaling, least squares.

Kendall's S (concordant minus discordant pairs, Kendall 1945) is computed
without enumerating all pairs. Equal (x, y) points are collapsed into weights,
each axis is cut into about sqrt(n) ordered buckets that keep equal values
together, and

    S = S(grid) + sum S(x strip) + sum S(y strip) - sum S(cell)

S(grid) compares bucket numbers only and comes from two-dimensional running
sums over the bucket grid; the strip terms compare points that share a bucket,
an equi-join of about n^1.5 candidate pairs in total. Strips holding a single
distinct value contribute nothing and are skipped, so a hot tied value never
forms one large group. Everything is grouped by optional key columns, so one
plan computes tau per year, per lag or per bootstrap replicate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from postpulse.session import materialize

ROUND_DIGITS = 12


def _sign(c: Column) -> Column:
    return F.signum(c).cast("bigint")


def _buckets(points: DataFrame, keys: list[str], col: str, out: str) -> DataFrame:
    """Bucket number of ``col`` within each key group: about sqrt(n) buckets, equal values together."""
    per_value = points.groupBy(*keys, col).agg(F.sum("w").alias("__vw"))
    w_all = Window.partitionBy(*keys) if keys else Window.partitionBy()
    w_ord = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("__vw").over(w_all)
    before = F.coalesce(F.sum("__vw").over(w_ord), F.lit(0))
    width = F.greatest(F.ceil(F.sqrt(total.cast("double"))), F.lit(1))
    bucketed = per_value.withColumn(out, F.floor(before / width).cast("bigint"))
    return points.join(bucketed.select(*keys, col, out), [*keys, col])


def kendall_s(points: DataFrame, x: str, y: str, keys: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Per key group: ``n`` (total weight), ``s`` (Kendall's S), ``tx``/``ty`` (tied pairs) and ``x_const``/``y_const``.

    ``points`` must hold non-NULL ``x`` and ``y``.
    """
    keys = list(keys)
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    pts = points.select(*keys, F.col(x).alias("x"), F.col(y).alias("y"), w.alias("w")).filter(F.col("w") > 0)
    pts = pts.groupBy(*keys, "x", "y").agg(F.sum("w").alias("w"))
    # The weighted points are read by every term below; store them once.
    pts = materialize(_buckets(_buckets(materialize(pts), keys, "x", "bx"), keys, "y", "by"))

    # Grid term: running sums over a dense bucket grid.
    cells = pts.groupBy(*keys, "bx", "by").agg(F.sum("w").alias("c"))
    extent = cells.groupBy(*keys).agg(F.max("bx").alias("mx"), F.max("by").alias("my"))
    dense = extent.select(*keys, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("mx"))).alias("bx"), "my").select(
        *keys, "bx", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("my"))).alias("by")
    )
    grid = dense.join(cells, [*keys, "bx", "by"], "left").withColumn("c", F.coalesce(F.col("c"), F.lit(0)))
    col_run = F.sum("c").over(Window.partitionBy(*keys, "bx").orderBy("by").rowsBetween(Window.unboundedPreceding, 0))
    grid = grid.withColumn("r", col_run)
    prefix = F.sum("r").over(Window.partitionBy(*keys, "by").orderBy("bx").rowsBetween(Window.unboundedPreceding, 0))
    grid = grid.withColumn("p", prefix)
    # q(bx, by) = P(bx - 1, by): points in lower x buckets with y bucket <= by.
    grid = grid.withColumn("q", F.coalesce(F.lag("p").over(Window.partitionBy(*keys, "by").orderBy("bx")), F.lit(0)))
    lower_left = F.coalesce(F.lag("q").over(Window.partitionBy(*keys, "bx").orderBy("by")), F.lit(0))
    lower_all = F.max("q").over(Window.partitionBy(*keys, "bx"))
    grid = grid.withColumn("ll", lower_left).withColumn("lu", lower_all - F.col("q"))
    s_grid = grid.groupBy(*keys).agg(F.sum(F.col("c") * (F.col("ll") - F.col("lu"))).alias("s_grid"))

    # Strip terms: exact comparisons of points sharing a bucket; single-value strips are skipped.
    def strip(on: list[str], ordered: str, other: str, name: str) -> DataFrame:
        multi = pts.groupBy(*keys, *on).agg(F.countDistinct(ordered).alias("nv")).filter(F.col("nv") > 1).drop("nv")
        side = pts.join(multi, [*keys, *on], "left_semi")
        a = side.select(*keys, *on, F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("w").alias("aw"))
        b = side.select(*keys, *on, F.col("x").alias("bx_"), F.col("y").alias("by_"), F.col("w").alias("bw"))
        lo, hi = ("ax", "bx_") if ordered == "x" else ("ay", "by_")
        o_lo, o_hi = ("ay", "by_") if ordered == "x" else ("ax", "bx_")
        pairs = a.join(b, [*keys, *on]).filter(F.col(lo) < F.col(hi))
        return pairs.groupBy(*keys).agg(F.sum(F.col("aw") * F.col("bw") * _sign(F.col(o_hi) - F.col(o_lo))).alias(name))

    s_x = strip(["bx"], "x", "y", "s_x")
    s_y = strip(["by"], "y", "x", "s_y")
    s_c = strip(["bx", "by"], "x", "y", "s_c")

    def ties(col: str, name: str) -> DataFrame:
        g = pts.groupBy(*keys, col).agg(F.sum("w").alias("t"))
        return g.groupBy(*keys).agg(
            F.sum(F.col("t") * (F.col("t") - 1) / 2).cast("double").alias(name),
            F.count(F.lit(1)).alias(f"{name}_values"),
        )

    base = pts.groupBy(*keys).agg(F.coalesce(F.sum("w"), F.lit(0)).alias("n"))
    out = base
    for part in (s_grid, s_x, s_y, s_c, ties("x", "tx"), ties("y", "ty")):
        out = join_one_row(out, part, keys)
    s = F.coalesce(F.col("s_grid"), F.lit(0)) + F.coalesce(F.col("s_x"), F.lit(0)) + F.coalesce(F.col("s_y"), F.lit(0)) - F.coalesce(F.col("s_c"), F.lit(0))
    return out.select(
        *keys, "n", s.cast("bigint").alias("s"), "tx", "ty",
        (F.col("tx_values") <= 1).alias("x_const"), (F.col("ty_values") <= 1).alias("y_const"),
    )


def join_one_row(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join on ``keys``; with no keys both sides hold one row and are joined on a constant."""
    if keys:
        return left.join(right, keys, "left")
    return left.withColumn("__one", F.lit(1)).join(F.broadcast(right.withColumn("__one", F.lit(1))), "__one", "left").drop("__one")


def tau_b(stats: DataFrame) -> Column:
    n0 = F.col("n").cast("double") * (F.col("n") - 1) / 2
    denom = F.sqrt((n0 - F.col("tx")) * (n0 - F.col("ty")))
    return F.when((F.col("n") >= 2) & ~F.col("x_const") & ~F.col("y_const"), F.col("s") / denom)


def rounded_pairs(df: DataFrame, x: str, y: str, keys: Sequence[str] = (), digits: int = ROUND_DIGITS) -> DataFrame:
    """Rows where both are non-NULL, rounded so floating-point noise does not break real ties."""
    return df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *keys, F.round(F.col(x), digits).alias(x), F.round(F.col(y), digits).alias(y)
    )


def kendall_tau(df: DataFrame, x: str, y: str, keys: Sequence[str] = (), weight: str | None = None,
                digits: int = ROUND_DIGITS) -> DataFrame:
    """Kendall tau-b of ``x`` and ``y`` per key group: ``(*keys, n, tau)``; NULL when a side is constant or n < 2."""
    cols = [*keys, x, y] + ([weight] if weight else [])
    pts = df.select(*cols).filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    pts = pts.withColumn(x, F.round(F.col(x), digits)).withColumn(y, F.round(F.col(y), digits))
    stats = kendall_s(pts, x, y, keys, weight)
    return stats.select(*keys, F.col("n").cast("bigint").alias("n"), tau_b(stats).alias("tau"))


def kendall_matrix(df: DataFrame, cols: Sequence[str], digits: int = ROUND_DIGITS) -> DataFrame:
    """Kendall tau-b for every ordered pair of ``cols``, diagonal included: ``(col_x, col_y, tau, n)``."""
    parts = []
    cols = list(cols)
    for i, cx in enumerate(cols):
        for cy in cols[i:]:
            if cx == cy:
                vals = df.select(F.round(F.col(cx), digits).alias("v")).filter(F.col("v").isNotNull())
                d = vals.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("v").alias("nv")).select(
                    F.lit(cx).alias("col_x"), F.lit(cy).alias("col_y"),
                    F.when((F.col("n") >= 2) & (F.col("nv") > 1), F.lit(1.0)).alias("tau"), F.col("n").cast("bigint").alias("n"),
                )
                parts.append(d)
            else:
                t = kendall_tau(df.select(F.col(cx).alias("__x"), F.col(cy).alias("__y")), "__x", "__y", digits=digits)
                parts.append(t.select(F.lit(cx).alias("col_x"), F.lit(cy).alias("col_y"), "tau", "n"))
                parts.append(t.select(F.lit(cy).alias("col_x"), F.lit(cx).alias("col_y"), "tau", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@F.pandas_udf(DoubleType())
def _two_sided_normal_p(z):
    """Two-sided standard normal p-value; applied to a one-row result only."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)) if v == v else float("nan"))


def kendall_significance(df: DataFrame, x: str, y: str, digits: int = ROUND_DIGITS) -> DataFrame:
    """tau-b with the tie-corrected variance of S, its z score and two-sided normal p-value."""
    pts = rounded_pairs(df, x, y, digits=digits)
    stats = kendall_s(pts, x, y)

    def tie_sums(col: str, p: str) -> DataFrame:
        t = pts.groupBy(col).agg(F.count(F.lit(1)).cast("double").alias("t"))
        return t.agg(
            F.sum(F.col("t") * (F.col("t") - 1) * (2 * F.col("t") + 5)).alias(f"{p}_v"),
            F.sum(F.col("t") * (F.col("t") - 1)).alias(f"{p}_1"),
            F.sum(F.col("t") * (F.col("t") - 1) * (F.col("t") - 2)).alias(f"{p}_2"),
        )

    joined = join_one_row(join_one_row(stats, tie_sums(x, "vt"), []), tie_sums(y, "vu"), [])
    n = F.col("n").cast("double")
    v0 = n * (n - 1) * (2 * n + 5)
    var = (v0 - F.col("vt_v") - F.col("vu_v")) / 18 + F.col("vt_1") * F.col("vu_1") / (2 * n * (n - 1)) + F.try_divide(
        F.col("vt_2") * F.col("vu_2"), 9 * n * (n - 1) * (n - 2)
    )
    tau = tau_b(stats)
    z = F.when(tau.isNotNull(), F.col("s") / F.sqrt(var))
    res = joined.select(F.col("n").cast("bigint").alias("n"), tau.alias("tau"), z.alias("z"))
    return res.withColumn("p_value", F.when(F.col("z").isNotNull(), _two_sided_normal_p(F.col("z"))))


def minmax_scale(df: DataFrame, cols: Sequence[str], suffix: str = "_norm") -> DataFrame:
    """Add ``<col>_norm`` = (x - min) / (max - min) over the non-NULL values; a constant column gives 0.

    The fit is a one-row aggregate broadcast back to the rows.
    """
    fit = df.agg(*[F.min(c).alias(f"__min_{c}") for c in cols], *[F.max(c).alias(f"__max_{c}") for c in cols])
    joined = join_one_row(df, fit, [])
    for c in cols:
        span = F.col(f"__max_{c}") - F.col(f"__min_{c}")
        joined = joined.withColumn(
            f"{c}{suffix}",
            F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(span == 0, F.lit(0.0)).otherwise(
                F.try_divide(F.col(c) - F.col(f"__min_{c}"), span)
            ),
        )
    return joined.drop(*[f"__min_{c}" for c in cols], *[f"__max_{c}" for c in cols])


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` over rows with both non-NULL; NULL when x is constant."""
    return df.agg(
        F.regr_count(F.col(y), F.col(x)).cast("bigint").alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
    )


def poisson_weight(u: Column, mean: float = 1.0, max_count: int = 20) -> Column:
    """Poisson(``mean``) count for a uniform ``u`` in [0, 1), by inverting the cumulative distribution."""
    out = F.lit(max_count)
    cdf, term = 0.0, math.exp(-mean)
    thresholds = []
    for k in range(max_count):
        cdf += term
        thresholds.append((k, cdf))
        term *= mean / (k + 1)
    for k, bound in reversed(thresholds):
        out = F.when(u < F.lit(bound), F.lit(k)).otherwise(out)
    return out


def bootstrap_tau(df: DataFrame, x: str, y: str, replicates: int = 200, level: float = 0.95, seed: int = 17,
                  key: str = "date") -> DataFrame:
    """Percentile bootstrap interval of Kendall tau-b: ``(n, tau, replicates, level, tau_lo, tau_hi, tau_se)``.

    Uses the Poisson bootstrap: every replicate gives each point an independent
    Poisson(1) weight derived from a hash of (seed, replicate, ``key``), so the
    replicates are reproducible, need no driver-side resampling, and all are
    computed in one pass of the weighted tau over (replicate, point) rows.
    """
    pts = df.select(key, x, y).filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    h = F.xxhash64(F.lit(seed), F.col("replicate"), F.col(key))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    replicated = pts.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    weighted = replicated.withColumn("w", poisson_weight(u)).filter(F.col("w") > 0)
    taus = kendall_tau(weighted, x, y, keys=["replicate"], weight="w").filter(F.col("tau").isNotNull())
    lo, hi = (1.0 - level) / 2.0, 1.0 - (1.0 - level) / 2.0
    spread = taus.agg(
        F.count(F.lit(1)).alias("replicates"),
        F.percentile(F.col("tau"), F.lit(lo)).alias("tau_lo"),
        F.percentile(F.col("tau"), F.lit(hi)).alias("tau_hi"),
        F.stddev_samp("tau").alias("tau_se"),
    )
    point = kendall_tau(pts, x, y).select("n", "tau")
    return join_one_row(point, spread, []).select(
        "n", "tau", F.col("replicates").cast("bigint"), F.lit(level).alias("level"), "tau_lo", "tau_hi", "tau_se")
