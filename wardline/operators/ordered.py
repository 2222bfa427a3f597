"""Order-dependent aggregates without funnelling a group through one task.

Curves, exact quantiles, row numbers and contiguous folds all need a running
total along an order. A window with only ``orderBy`` (or ``partitionBy`` on a
few model names) would put a whole group into one task. Instead, rows are cut
into contiguous range buckets by quantiles of the order key's values, every
bucket is totalled, the bucket totals (a small table) get exclusive offsets,
and the running total inside each bucket is a window partitioned by
(group, bucket).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Range buckets per shuffle partition. A bucket is one window partition, so the
# bucket count follows the cluster's partition setting: a bigger cluster cuts
# each ordered group into more, smaller window tasks.
BUCKETS_PER_PARTITION = 4
MIN_BUCKETS = 64
VALUES_PER_BUCKET = 50


def default_buckets(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(MIN_BUCKETS, BUCKETS_PER_PARTITION * parts)


def _grouped(df: DataFrame, groups: list[str]) -> tuple[DataFrame, list[str]]:
    if groups:
        return df, list(groups)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def add_buckets(df: DataFrame, groups: list[str], key: str, buckets: int | None = None) -> DataFrame:
    """Add ``_b``: a contiguous range bucket of the numeric ``key`` within each group.

    Equal keys always share a bucket. The edges are weighted quantiles of the key's
    distinct values, or of a hashed sample of these where a group has more than
    ``VALUES_PER_BUCKET`` per bucket. So no task sees more of a group than that, and the
    same rows always give the same edges. The sample only evens out the buckets' sizes;
    results do not depend on it. A row's bucket is the number of edges below its key,
    found by a binary search of native ``try_element_at`` steps.
    """
    buckets = buckets or default_buckets(df)
    if buckets <= 1:
        return df.withColumn("_b", F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    values = df.groupBy(*groups, F.col(key).cast("double").alias("_x")).agg(F.count(F.lit(1)).alias("_n"))
    sizes = values.groupBy(*groups).agg(F.count(F.lit(1)).alias("_values"))
    share = F.pmod(F.xxhash64("_x"), F.lit(1 << 31)) / (1 << 31)
    edges = (values.join(sizes, groups).where(share * F.col("_values") < VALUES_PER_BUCKET * buckets)
             .groupBy(*groups).agg(F.percentile("_x", probs, F.col("_n")).alias("_edges")))
    out = df.join(edges, groups, "left")
    out = count_below(out, "_edges", F.col(key).cast("double"), len(probs), "_b")
    return out.drop("_edges")


def count_below(df: DataFrame, edges: str, x: Column, size: int, name: str,
                inclusive: bool = False) -> DataFrame:
    """Add ``name``: how many entries of the sorted array ``edges`` are < x (<= x if inclusive).

    A binary search of native ``try_element_at`` steps, log2(size) per row;
    ``size`` bounds the array length.
    """
    out = df.withColumn(name, F.lit(0))
    step = 1 << max(size, 1).bit_length() - 1
    while step >= 1:
        probe = F.col(name) + F.lit(step)
        e = F.try_element_at(edges, probe)
        hit = (e <= x) if inclusive else (e < x)
        out = out.withColumn(name, F.when(hit, probe).otherwise(F.col(name)))
        step >>= 1
    return out


def running_totals(df: DataFrame, groups: list[str], order: list, values: dict[str, Column],
                   key: str | None = None, exclusive: bool = False,
                   buckets: int | None = None) -> DataFrame:
    """Add running sums of ``values`` (output name -> expression) along ``order`` per group.

    ``order`` is a list of ascending sort columns (negate for descending);
    ``key`` names a numeric column whose ascending order agrees with the first
    sort column and is used for bucketing (default: the first order column).
    Sums include the current row unless ``exclusive``. The order must be total
    within a group, or ties get an arbitrary but consistent running order.
    """
    df, gcols = _grouped(df, groups)
    tmp = {f"_v_{name}": expr for name, expr in values.items()}
    df = df.withColumns(tmp)
    key = key or (order[0] if isinstance(order[0], str) else None)
    if key is None:
        df = df.withColumn("_key", order[0])
        key = "_key"
    df = add_buckets(df, gcols, key, buckets)
    totals = df.groupBy(*gcols, "_b").agg(*[F.sum(c).alias(c) for c in tmp])
    w_off = Window.partitionBy(*gcols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*gcols, "_b", *[F.coalesce(F.sum(c).over(w_off), F.lit(0))
                                            .alias(f"{c}_off") for c in tmp])
    df = df.join(offsets, gcols + ["_b"], "left")
    end = -1 if exclusive else 0
    w = (Window.partitionBy(*gcols, "_b").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, end))
    out = df.withColumns({name: F.coalesce(F.sum(f"_v_{name}").over(w), F.lit(0))
                          + F.col(f"_v_{name}_off") for name in values})
    drop = list(tmp) + [f"{c}_off" for c in tmp] + ["_b"]
    if not groups:
        drop.append("_all")
    if "_key" in out.columns:
        drop.append("_key")
    return out.drop(*drop)


def row_index(df: DataFrame, groups: list[str], order: list, key: str | None = None,
              name: str = "idx") -> DataFrame:
    """Add a 0-based row number along ``order`` within each group, computed in parallel."""
    return running_totals(df, groups, order, {name: F.lit(1).cast("long")}, key=key,
                          exclusive=True)


def sorted_index(values: DataFrame, column: str, keep: Callable[[DataFrame, str], DataFrame], name: str = "idx") -> DataFrame:
    """The distinct ``column`` of ``values`` with its 0-based place in sorted order, of any sortable type.

    Values are sorted in ranges, one per partition, and numbered within these. ``keep``
    writes the ranges and reads them back, so that every step sees the same ones.
    """
    ranges = keep(values.select(column).distinct().repartitionByRange(column).withColumn("_part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = (ranges.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(column))
    return (ranges.withColumn("_place", place).join(offsets, "_part")
            .select(column, (F.col("_offset") + F.col("_place") - 1).cast("int").alias(name)))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float],
                    name: str = "quantiles") -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics, per group.

    Returns one row per group with ``name`` an array in ``probs`` order and
    ``n`` the number of non-null values.
    """
    return quantiles_of_counts(value_counts(df, groups, value), groups, probs, name)


def value_counts(df: DataFrame, groups: list[str], value: str, **more: Column) -> DataFrame:
    """Per group and distinct ``value`` (``_v``, neither null nor NaN): its rows ``_cnt`` and ``more`` aggregates."""
    v = df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    return v.groupBy(*groups, F.col(value).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_cnt"), *[e.alias(k) for k, e in more.items()])


def quantiles_of_counts(counts: DataFrame, groups: list[str], probs: list[float],
                        name: str = "quantiles") -> DataFrame:
    """``exact_quantiles`` of values given by ``value_counts``.

    The running count gives each distinct value its range of positions, and each
    probe position finds its value there. No group's values are held in one task.
    ``counts`` is read several times: persist it where its rows are costly to build.
    """
    counts, gcols = _grouped(counts.select(*groups, "_v", "_cnt"), groups)
    sized = counts.join(counts.groupBy(*gcols).agg(F.sum("_cnt").alias("n")), gcols)
    run = running_totals(sized, gcols, ["_v"], {"_end": F.col("_cnt")}, key="_v")
    run = run.withColumn("_start", F.col("_end") - F.col("_cnt"))
    # Few values cover a probed position. The others leave before the costlier work per probe.
    places = [(F.col("n") - 1) * float(p) for p in probs]
    run = run.where(reduce(or_, [(F.floor(x) < F.col("_end")) & (F.ceil(x) >= F.col("_start")) for x in places]))
    probe = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"))
                      for i, p in enumerate(probs)])
    pos = F.transform(probe, lambda s: F.struct(
        s["i"].alias("i"), ((F.col("n") - 1) * s["p"]).alias("pos")))
    run = run.withColumn("_probe", pos)
    # Each distinct value answers the probes whose lower or upper position it covers.
    hits = F.filter(F.transform("_probe", lambda s: F.struct(
        s["i"].alias("i"), s["pos"].alias("pos"),
        ((F.floor(s["pos"]) >= F.col("_start")) & (F.floor(s["pos"]) < F.col("_end")))
        .alias("lo"),
        ((F.ceil(s["pos"]) >= F.col("_start")) & (F.ceil(s["pos"]) < F.col("_end")))
        .alias("hi"))), lambda s: s["lo"] | s["hi"])
    found = run.select(*gcols, "n", "_v", F.explode(hits).alias("h"))
    per_probe = found.groupBy(*gcols, "n", F.col("h.i").alias("i"), F.col("h.pos").alias("pos")).agg(
        F.max(F.when(F.col("h.lo"), F.col("_v"))).alias("lo"),
        F.max(F.when(F.col("h.hi"), F.col("_v"))).alias("hi"))
    q = per_probe.withColumn(
        "q", F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("pos") - F.floor("pos")))
    out = q.groupBy(*gcols, "n").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "q"))), lambda s: s["q"])
        .alias(name))
    return out.drop("_all") if not groups else out
