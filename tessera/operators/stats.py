"""Statistics and chart data: quantiles, box plots, histograms, correlations,
linear fits, confidence bands and kernel densities."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import relational
from tessera.session import work_path
from tessera.sources.report import staged


def value_frequencies(df: DataFrame, c: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., value, _freq) over non-null values: the pre-aggregation used by the
    exact quantile operators, so memory follows distinct values, not rows."""
    return (df.filter(F.col(c).isNotNull()).groupBy(*by, c)
            .agg(F.count(F.lit(1)).alias("_freq")))


def exact_quantiles(df: DataFrame, c: str, probs: Sequence[float], by: Sequence[str] = (),
                    names: Sequence[str] | None = None, freq: DataFrame | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position (n - 1) * p, with n,
    per group (one row per group holding a non-null value).

    No task holds a whole group. Values are counted first; the distinct values
    are range-partitioned on (group, value) so every task sorts a balanced
    slice; each value gets the interval of ranks it covers from a running
    count inside its slice plus the counts of the earlier slices of its group
    (a small table, one row per slice and group). Each value then checks the
    two ranks around every requested position, and the few matching values per
    group are interpolated."""
    names = names or [f"q{int(round(p * 100))}" for p in probs]
    by = list(by)
    f = freq if freq is not None else value_frequencies(df, c, by)
    r, sizes = rank_intervals(f, c, by)
    n = F.col("n")
    targets, fracs = [], []
    for i, p in enumerate(probs):
        h = (n - 1) * F.lit(float(p))
        fl = F.floor(h)
        fracs.append(h - fl)
        for part, k in ((1, fl + 1), (2, F.least(F.ceil(h), n - 1) + 1)):
            targets.append(F.struct(F.lit(i * 2 + part - 1).alias("slot"), k.cast("long").alias("k")))
    groups = sizes.select(*by, "n", F.array(*targets).alias("_t"))
    if by:
        # groups is small but the end of the ranking plan: adaptive execution
        # broadcasts it from its measured size, with no extra job to count it
        j = relational.null_safe_join(r, groups, by)
    else:
        j = relational.attach_row(r, groups)
    hit = F.filter("_t", lambda t: (t["k"] >= F.col("_lo")) & (t["k"] <= F.col("_hi")))
    hits = (j.select(*by, "n", F.explode(hit).alias("_h"), F.col(c).cast("double").alias("_v"))
            .withColumn("slot", F.col("_h.slot")))
    slots = [F.max(F.when(F.col("slot") == s, F.col("_v"))).alias(f"_s{s}") for s in range(2 * len(probs))]
    wide = hits.groupBy(*by, "n").agg(*slots)
    out = []
    for i, nm in enumerate(names):
        v1, v2, fr = F.col(f"_s{2 * i}"), F.col(f"_s{2 * i + 1}"), fracs[i]
        out.append(F.when(fr == 0, v1).otherwise((F.lit(1.0) - fr) * v1 + fr * v2).alias(nm))
    return wide.select(*by, n.cast("long").alias("n"), *out)


def rank_intervals(freq: DataFrame, c: str, by: Sequence[str] = (),
                   partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Distinct values with their counts (`_freq`) and the interval of 1-based
    ranks [_lo, _hi] they cover in ascending order within their group, and the
    size `n` of each group. Both come from one written range partitioning: a running
    count inside each slice, plus the counts of the group's earlier slices,
    taken from a table of one row per slice and group."""
    by = list(by)
    parts = partitions or int(freq.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    order = [*[F.col(b).asc_nulls_first() for b in by], F.col(c).asc()]
    ranged = freq.repartitionByRange(parts, *order).withColumn("_pid", F.spark_partition_id())
    ranged = staged(ranged, work_path(freq.sparkSession, "value-ranges"))
    slices = ranged.groupBy("_pid", *by).agg(F.sum("_freq").alias("_cnt"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_pid", *by, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    sizes = slices.groupBy(*by).agg(F.sum("_cnt").alias("n"))
    w = (Window.partitionBy("_pid", *by).orderBy(F.col(c).asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_run", F.sum("_freq").over(w))
    j = relational.null_safe_join(local, offsets, ["_pid", *by])
    ranked = (j.withColumn("_hi", F.col("_off") + F.col("_run"))
              .withColumn("_lo", F.col("_hi") - F.col("_freq") + 1)
              .drop("_pid", "_run", "_off"))
    return ranked, sizes


def _attach(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    if by:
        return relational.null_safe_join(df, stats, by)
    return relational.attach_row(df, stats)


def box_stats(df: DataFrame, c: str, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, whiskers (the furthest values within 1.5 IQR of the box) and
    the outlier count per group, over non-null values."""
    f = value_frequencies(df, c, by)
    q = exact_quantiles(df, c, [0.25, 0.5, 0.75], by, ["q1", "median", "q3"], freq=f)
    j = _attach(f, q, by)
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - 1.5 * iqr
    hi_fence = F.col("q3") + 1.5 * iqr
    v = F.col(c)
    return (j.groupBy(*by, "n", "q1", "median", "q3")
            .agg(F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
                 F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
                 F.coalesce(F.sum(F.when((v < lo_fence) | (v > hi_fence), F.col("_freq"))),
                            F.lit(0)).cast("long").alias("n_outliers")))


def histogram(df: DataFrame, c: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from the minimum to the maximum of the non-null values;
    bin b covers [lo + (b-1)w, lo + bw) and the last bin also holds the maximum.
    Empty bins are kept with count 0. A constant column gives one bin."""
    vals = df.select(F.col(c).cast("double").alias("v")).filter(F.col("v").isNotNull())
    st = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    st = st.filter(F.col("lo").isNotNull()).withColumn(
        "nb", F.when(F.col("lo") == F.col("hi"), 1).otherwise(bins)).withColumn(
        "w", (F.col("hi") - F.col("lo")) / bins)
    j = relational.attach_row(vals, st).filter(F.col("lo").isNotNull())
    raw = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1
    b0 = F.when(F.col("nb") == 1, 1).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
    j = j.withColumn("b", b0)
    # settle float rounding against the stated bin edges
    lower = F.col("lo") + (F.col("b") - 1) * F.col("w")
    upper = F.col("lo") + F.col("b") * F.col("w")
    j = j.withColumn("b", F.when((F.col("nb") > 1) & (F.col("v") < lower) & (F.col("b") > 1), F.col("b") - 1)
                     .when((F.col("nb") > 1) & (F.col("v") >= upper) & (F.col("b") < bins), F.col("b") + 1)
                     .otherwise(F.col("b")))
    counts = j.groupBy("b").agg(F.count(F.lit(1)).alias("count"))
    grid = st.select("lo", "hi", "w", "nb", F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin"))
    return (grid.join(counts, grid["bin"] == counts["b"], "left")
            .select(F.col("bin").cast("int"),
                    F.when(F.col("nb") == 1, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    F.when(F.col("nb") == 1, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def pearson(x: str, y: str) -> Column:
    """Pearson r over rows where both are non-null; null if either is constant."""
    return F.try_divide(F.regr_sxy(F.col(y), F.col(x)),
                        F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x))))


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Lower triangle of the correlation matrix: one row per pair (col_a, col_b)
    with col_a later in `cols` than col_b, from a single aggregation pass."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[:i]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        aggs += [F.regr_count(F.col(a), F.col(b)).alias(f"n{k}"), pearson(a, b).alias(f"r{k}")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                        F.col(f"n{k}").cast("long").alias("n_pairs"), F.col(f"r{k}").alias("r"))
               for k, (a, b) in enumerate(pairs)]
    return one.select(F.inline(F.array(*structs)))


def co_moments(df: DataFrame, cols: Sequence[str], centre: DataFrame) -> DataFrame:
    """Lower triangle of the correlation matrix of many columns, one row per pair
    (name later in `cols` than other) with its Pearson r, null when either
    column is constant. Rows with a missing value in any column are left out.

    `centre` holds one row with a value near the mean of each column (the mean
    over a wider table will do). Sums of products are taken of the distances
    from it, so they don't cancel as raw sums of squares do, and all pairs share
    one set of sums: k (k + 1) / 2 + k of them instead of several per pair."""
    c0 = centre.select(F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])).scalar()
    whole = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna().withColumn("_centre", c0)
    near = whole.select(*[(F.col(c) - F.col("_centre")[i]).alias(f"_{i}") for i, c in enumerate(cols)])
    k = range(len(cols))
    sums = near.agg(F.count(F.lit(1)).alias("n"),
                    F.array(*[F.expr(f"sum(_{i})") for i in k]).alias("s"),
                    F.array(*[F.expr(f"min(_{i}) = max(_{i})") for i in k]).alias("flat"),
                    F.array(*[F.expr(f"sum(_{i} * _{j})") for i in k for j in range(i + 1)]).alias("p"))
    # the products stand row after row of the triangle: (0, 0), (1, 0), (1, 1), (2, 0), ...
    pairs = F.expr("array(" + ", ".join(f"struct({i} AS i, {j} AS j)" for i in k for j in range(i)) + ")")

    def moment(a: str, b: str) -> Column:
        return F.expr(f"p[CAST({a} * ({a} + 1) / 2 AS INT) + {b}] - s[{a}] * s[{b}] / n")

    names = F.array(*[F.lit(c) for c in cols])
    r = F.try_divide(moment("i", "j"), F.sqrt(moment("i", "i")) * F.sqrt(moment("j", "j")))
    return sums.select("*", F.inline(pairs)).select(
        names[F.col("i")].alias("name"), names[F.col("j")].alias("other"),
        F.when(~F.col("flat")[F.col("i")] & ~F.col("flat")[F.col("j")], r).alias("r"))


def linear_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares y = intercept + slope * x per group, with r2 and n."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    return df.groupBy(*by).agg(
        F.regr_count(ys, xs).alias("n"),
        F.regr_slope(ys, xs).alias("slope"),
        F.regr_intercept(ys, xs).alias("intercept"),
        F.regr_r2(ys, xs).alias("r2"))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularized incomplete beta function (Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def _betainc(a: float, b: float, x: float) -> float:
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    bt = math.exp(lbt)
    if x < (a + 1.0) / (a + b + 2.0):
        return bt * _betacf(a, b, x) / a
    return 1.0 - bt * _betacf(b, a, 1.0 - x) / b


def t_cdf(t: float, dof: float) -> float:
    """Student's t distribution function."""
    x = dof / (dof + t * t)
    tail = 0.5 * _betainc(dof / 2.0, 0.5, x)
    return 1.0 - tail if t >= 0 else tail


def t_quantile(p: float, dof: float) -> float:
    """Inverse of t_cdf by bisection (p in (0, 1))."""
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_cdf(mid, dof) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def fit_band(df: DataFrame, x: str, y: str, points: int = 80, level: float = 0.95) -> DataFrame:
    """Ordinary least squares of y on x with its confidence band for the mean on
    an evenly spaced grid from min x to max x. The moments come from one
    aggregation; only that one row reaches the driver, to look up the t value."""
    pts = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    mom = pts.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.min("x").alias("x0"),
                  F.max("x").alias("x1"), F.regr_sxx("y", "x").alias("sxx"),
                  F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a"),
                  F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    row = mom.first()
    spark = df.sparkSession
    schema = "grid_index int, x double, fitted double, lower double, upper double"
    if row is None or row["n"] < 3 or not row["sxx"] or row["sxx"] <= 0:
        return spark.createDataFrame([], schema)
    t = t_quantile(1.0 - (1.0 - level) / 2.0, row["n"] - 2)
    sse = max(row["syy"] - row["sxy"] * row["sxy"] / row["sxx"], 0.0)
    s = math.sqrt(sse / (row["n"] - 2))
    step = (F.col("x1") - F.col("x0")) / (points - 1)
    grid = mom.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("grid_index"))
    gx = F.when(F.col("grid_index") == points, F.col("x1")).otherwise(
        F.col("x0") + (F.col("grid_index") - 1) * step)
    grid = grid.withColumn("gx", gx)
    fitted = F.col("a") + F.col("b") * F.col("gx")
    half = F.lit(t * s) * F.sqrt(1.0 / F.col("n") + F.pow(F.col("gx") - F.col("mx"), 2) / F.col("sxx"))
    return grid.select(F.col("grid_index").cast("int"), F.col("gx").alias("x"), fitted.alias("fitted"),
                       (fitted - half).alias("lower"), (fitted + half).alias("upper"))


def density(df: DataFrame, c: str, points: int = 1000, chunk: int = 2048) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth h = s * n^(-1/5) on an
    evenly spaced grid from min - range/2 to max + range/2.

    Values are counted first; each task then adds up the kernels of its own
    distinct values on the whole grid with NumPy and emits one partial sum per
    grid point, and a final aggregation adds the partial sums. Only the one-row
    summary (n, s, min, max) reaches the driver."""
    import numpy as np
    import pandas as pd

    spark = df.sparkSession
    schema = "grid_index int, x double, density double"
    vals = df.select(F.col(c).cast("double").alias("v")).filter(F.col("v").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                  F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if st is None or st["n"] < 2 or not st["s"]:
        return spark.createDataFrame([], schema)
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    h = s * n ** (-0.2)
    rng = hi - lo
    grid = np.linspace(lo - rng / 2.0, hi + rng / 2.0, points)

    def partial(batches):
        acc = np.zeros(points)
        for pdf in batches:
            v = pdf["v"].to_numpy()
            w = pdf["_freq"].to_numpy().astype(float)
            for i in range(0, len(v), chunk):
                z = (grid[None, :] - v[i:i + chunk, None]) / h
                acc += (np.exp(-0.5 * z * z) * w[i:i + chunk, None]).sum(axis=0)
        yield pd.DataFrame({"grid_index": np.arange(1, points + 1, dtype="int32"), "part": acc})

    freq = vals.groupBy("v").agg(F.count(F.lit(1)).alias("_freq"))
    parts = freq.mapInPandas(partial, "grid_index int, part double")
    scale = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    xs = F.lit(lo - rng / 2.0) + (F.col("grid_index") - 1) * F.lit((2.0 * rng) / (points - 1))
    return (parts.groupBy("grid_index").agg(F.sum("part").alias("_sum"))
            .select("grid_index", xs.alias("x"), (F.col("_sum") * F.lit(scale)).alias("density")))


def value_shares(df: DataFrame, c: str, count_name: str = "n_rows", share_name: str = "share_pct") -> DataFrame:
    """Each non-null value's share of the non-null rows, in percent."""
    counts = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name).alias("_total"))
    return (relational.attach_row(counts, total)
            .withColumn(share_name, F.col(count_name) * 100.0 / F.col("_total")).drop("_total"))
