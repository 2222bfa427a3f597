"""Fitted feature preparation on wide tables: statistics, scalers, encoders and bins.

Fitting is a distributed aggregate whose result is a small table (one row per
feature, or a handful of edges); transforming is a projection, or a join with
that small table. Statistics over several columns are computed on a long
(feature, value) view, so one aggregate serves any number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.ordered import exact_quantiles


def long_values(df: DataFrame, cols: list[str], keys: list[str] | None = None,
                fill: float | None = None) -> DataFrame:
    """(keys..., feature, value) with one row per input row and column, in column order."""
    def v(c):
        x = F.col(c).cast("double")
        return F.coalesce(x, F.lit(float(fill))) if fill is not None else x
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), v(c).alias("value")) for c in cols])
    return df.select(*(keys or []), F.inline(cells))


def simple_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: mean, exact median, mode (smallest on ties) and missing count; nulls ignored."""
    lv = long_values(df, cols)
    basic = lv.groupBy("feature").agg(F.avg("value").alias("mean"),
                                      F.count_if(F.col("value").isNull()).alias("n_missing"))
    med = exact_quantiles(lv, ["feature"], "value", [0.5], "q").select(
        "feature", F.col("q")[0].alias("median"))
    counts = lv.filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"))
    mode = counts.groupBy("feature").agg(
        F.max_by("value", F.struct(F.col("n"), -F.col("value"))).alias("mode"))
    return basic.join(med, "feature", "left").join(mode, "feature", "left") \
        .select("feature", "mean", "median", "mode", "n_missing")


def sparse_stddev(df: DataFrame, cols: list[str], p: float = 0.2) -> DataFrame:
    """Per column (null as 0): share of zeros, and the population spread of non-zeros if that share < p."""
    lv = long_values(df, cols, fill=0.0)
    agg = lv.groupBy("feature").agg(
        F.avg((F.col("value") == 0).cast("double")).alias("zero_share"),
        F.stddev_pop(F.when(F.col("value") != 0, F.col("value"))).alias("_sd"))
    return agg.select("feature", "zero_share",
                      F.when(F.col("zero_share") < p, F.coalesce("_sd", F.lit(0.0)))
                      .otherwise(0.0).alias("sdev"))


def variances(df: DataFrame, cols: list[str], threshold: float = 0.0) -> DataFrame:
    """Population variance per column over non-null values; kept when it exceeds ``threshold``."""
    lv = long_values(df, cols)
    return lv.groupBy("feature").agg(F.var_pop("value").alias("variance")).select(
        "feature", "variance", F.coalesce(F.col("variance") > threshold, F.lit(False)).alias("kept"))


def missing_list(cols: list[str]) -> Column:
    """Names of the null columns, in the given order."""
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                    lambda x: x.isNotNull())


def standard_scale(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """(x - mean) / population sd per column; a zero sd becomes 1; null stays null."""
    stats = df.agg(*[e for c in cols for e in (F.avg(c).alias(f"_m_{c}"),
                                               F.stddev_pop(c).alias(f"_s_{c}"))])
    j = df.crossJoin(F.broadcast(stats))
    return j.select(*keys, *[((F.col(c) - F.col(f"_m_{c}"))
                              / F.when(F.col(f"_s_{c}") == 0, 1.0).otherwise(F.col(f"_s_{c}")))
                             .alias(c) for c in cols])


def robust_scale(df: DataFrame, cols: list[str], keys: list[str],
                 q_range: tuple[float, float] = (0.25, 0.75)) -> DataFrame:
    """(x - median) / (q_hi - q_lo) per column, exact interpolated quantiles; zero range becomes 1."""
    q = exact_quantiles(long_values(df, cols), ["feature"], "value",
                        [q_range[0], 0.5, q_range[1]], "q")
    wide = q.groupBy().pivot("feature", cols).agg(F.first("q"))
    j = df.crossJoin(F.broadcast(wide.select(*[F.col(c).alias(f"_q_{c}") for c in cols])))
    out = []
    for c in cols:
        qs = F.col(f"_q_{c}")
        rng = qs[2] - qs[0]
        out.append(((F.col(c) - qs[1]) / F.when(rng == 0, 1.0).otherwise(rng)).alias(c))
    return j.select(*keys, *out)


def quantile_bins(df: DataFrame, col: str, n_bins: int, keys: list[str]) -> DataFrame:
    """Bin = number of interior quantile edges (k/n, interpolated) at or below the value."""
    probs = [k / n_bins for k in range(1, n_bins)]
    edges = exact_quantiles(df, [], col, probs, "_edges").select("_edges")
    j = df.crossJoin(F.broadcast(edges))
    x = F.col(col)
    return j.select(*keys, x.alias(col),
                    F.when(x.isNotNull(), F.size(F.filter("_edges", lambda e: e <= x)))
                    .cast("int").alias("bin"))


def one_hot(col: str, levels: list[str], prefix: str | None = None) -> list[Column]:
    """One INT column per level, in sorted level order; unknown or null gives all zeros."""
    prefix = prefix or col
    return [F.coalesce((F.col(col) == F.lit(lv)).cast("int"), F.lit(0))
            .alias(f"{prefix}_{lv.replace(' ', '_')}") for lv in sorted(levels)]


def anova_f(df: DataFrame, cols: list[str], label: str = "label", k: int = 2) -> DataFrame:
    """One-way ANOVA F of each column against the label groups, over its non-null rows.

    Within-group squares come from each group's population variance (a stable
    merge of partial moments), never from raw sums of squares.
    """
    lv = long_values(df, cols, keys=[label]).filter(F.col("value").isNotNull())
    g = lv.groupBy("feature", label).agg(F.count(F.lit(1)).alias("ng"),
                                         F.avg("value").alias("mg"),
                                         F.var_pop("value").alias("vg"))
    tot = g.groupBy("feature").agg(
        F.sum("ng").alias("n"),
        (F.sum(F.col("ng") * F.col("mg")) / F.sum("ng")).alias("m"))
    j = g.join(tot, "feature")
    s = j.groupBy("feature", "n").agg(
        F.sum(F.col("ng") * (F.col("mg") - F.col("m")) ** 2).alias("ssb"),
        F.sum(F.col("ng") * F.col("vg")).alias("ssw"))
    f = (F.col("ssb") / (k - 1)) / (F.col("ssw") / (F.col("n") - k))
    ok = (F.col("ssw") > 0) & (F.col("n") > k)
    return s.select("feature", F.when(ok, f).alias("f_score"), F.col("n").cast("long"))
