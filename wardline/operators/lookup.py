"""Lookups of free text against dimension tables, expressed as joins.

Dimensions here (postal codes, drug classes, departments, column names) are
fixed-size reference tables, so they are broadcast; the fact side is never
shuffled for a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.graph import Keep
from wardline.operators.grid import nearest

# Largest dimension this module will broadcast, and largest one it will write into a plan, in rows.
BROADCAST_LIMIT = 200_000
INLINE_LIMIT = 1_000


def normalize_key(col) -> Column:
    """Lower-case, turn every non-alphanumeric character into a space, collapse spaces, trim."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]", " "), r"\s+", " "))


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Broadcast a dimension after checking it is within ``limit`` rows; otherwise
    return it unchanged so the planner shuffles both sides."""
    n = df.count()
    return F.broadcast(df) if n <= limit else df


ZIP_PATTERN = r"^(\d{5})(-\d{4})?$"


def zip_lookup(df: DataFrame, text: str, zips: DataFrame) -> DataFrame:
    """Add ``zip`` (first five digits of a 5-digit or zip+4 text) and its coordinates."""
    t = F.trim(F.col(text))
    z = F.when(t.rlike(ZIP_PATTERN), F.regexp_extract(t, ZIP_PATTERN, 1).cast("int"))
    dim = zips.select("zip", F.col("latitude").alias("zip_lat"), F.col("longitude").alias("zip_lon"))
    return df.withColumn("zip", z).join(checked_broadcast(dim), "zip", "left")


def state_keys(zips: DataFrame) -> DataFrame:
    """Normalised state code and name -> state_code with the mean of its postal points."""
    states = zips.groupBy("state_code").agg(F.first("state_name").alias("state_name"),
                                            F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
    keys = states.select(F.explode(F.array(normalize_key("state_code"), normalize_key("state_name")))
                         .alias("key"), "state_code", "lat", "lon")
    return keys.dropDuplicates(["key"])


def state_lookup(df: DataFrame, text: str, zips: DataFrame) -> DataFrame:
    """Add ``state_lat``/``state_lon``/``state_match`` when the whole text names a state."""
    keys = state_keys(zips).select(F.col("key").alias("_nk"), F.col("state_code").alias("state_match"),
                                   F.col("lat").alias("state_lat"), F.col("lon").alias("state_lon"))
    return df.withColumn("_nk", normalize_key(text)).join(checked_broadcast(keys), "_nk", "left").drop("_nk")


def city_lookup(df: DataFrame, key: str, text: str, zips: DataFrame) -> DataFrame:
    """Add ``city``, ``city_state`` and city coordinates for 'City, State' text.

    The state is the longest token suffix naming a state; the city is the rest
    without one-letter tokens. Candidate suffixes are joined to the state keys,
    so state names of any length are found without a fixed list.
    """
    skeys = state_keys(zips).select(F.col("key").alias("_suffix"), F.col("state_code").alias("city_state"))
    toks = F.split(normalize_key(text), " ")
    cands = df.select(key, toks.alias("_toks")).filter(F.col("_toks")[0] != "").select(
        key, "_toks", F.explode(F.sequence(F.lit(1), F.size("_toks"))).alias("_k")).withColumn(
        "_suffix", F.array_join(F.slice("_toks", -F.col("_k"), F.col("_k")), " "))
    hit = cands.join(checked_broadcast(skeys), "_suffix").groupBy(key).agg(
        F.max_by(F.struct("city_state", "_toks", "_k"), "_k").alias("_m"))
    rest = F.slice("_m._toks", 1, F.size("_m._toks") - F.col("_m._k"))
    parsed = hit.select(key, F.col("_m.city_state").alias("city_state"),
                        F.array_join(F.filter(rest, lambda t: F.length(t) > 1), " ").alias("city")) \
        .filter(F.col("city") != "")
    cities = zips.groupBy(normalize_key("city").alias("city"), F.col("state_code").alias("city_state")).agg(
        F.avg("latitude").alias("city_lat"), F.avg("longitude").alias("city_lon"))
    located = parsed.join(checked_broadcast(cities), ["city", "city_state"], "left")
    return df.join(located, key, "left")


def first_int(col) -> Column:
    """The first run of digits in the text as an integer, or null."""
    d = F.regexp_extract(F.coalesce(F.col(col), F.lit("")), r"(\d+)", 1)
    return F.when(d != "", d.try_cast("int"))


def word_counts(df: DataFrame, key: str, text: str, pattern: str = r"[\p{L}\p{Nd}]+") -> DataFrame:
    """(key, token, n) counts of the lower-cased tokens matching ``pattern`` per row."""
    toks = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(pattern), 0)
    return df.select(key, F.explode(toks).alias("token")).groupBy(key, "token").agg(
        F.count(F.lit(1)).alias("n"))


def char_counts(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, token, n) counts of each character of the text."""
    chars = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), ""), lambda c: c != "")
    return df.select(key, F.explode(chars).alias("token")).groupBy(key, "token").agg(
        F.count(F.lit(1)).alias("n"))


def nearest_by_counts(items: DataFrame, item_key: str, dictionary: DataFrame, dict_key: str,
                      tie: str) -> DataFrame:
    """For each item, the dictionary entry nearest in Euclidean distance of token counts.

    ``items`` is (item_key, token, n) and ``dictionary`` is (dict_key, tie, token, n).
    |a - b|^2 = |a|^2 + |b|^2 - 2 a.b: dot products come from an equi-join on
    token, and the best entry sharing no token with an item is always the
    dictionary entry of smallest norm, so no item x dictionary product is formed.
    Ties go to the smaller ``tie`` value. Returns (item_key, dict_key, tie, distance).
    """
    a_norm = items.groupBy(item_key).agg(F.sum(F.col("n") * F.col("n")).alias("_an"))
    b_norm = dictionary.groupBy(dict_key, tie).agg(F.sum(F.col("n") * F.col("n")).alias("_bn"))
    d = checked_broadcast(dictionary.select(dict_key, "token", F.col("n").alias("_bn_tok")))
    dots = items.join(d, "token").groupBy(item_key, dict_key).agg(
        F.sum(F.col("n") * F.col("_bn_tok")).alias("_dot"))
    shared = dots.join(checked_broadcast(b_norm), dict_key).join(a_norm, item_key).select(
        item_key, dict_key, tie, (F.col("_an") + F.col("_bn") - 2 * F.col("_dot")).alias("_d2"))
    smallest = b_norm.orderBy("_bn", tie).limit(1)
    lone = a_norm.join(F.broadcast(smallest.withColumn("_one", F.lit(1))),
                       F.lit(1) == F.col("_one")).select(
        item_key, dict_key, tie, (F.col("_an") + F.col("_bn")).alias("_d2"))
    best = shared.unionByName(lone).groupBy(item_key).agg(
        F.min_by(F.struct(dict_key, tie, "_d2"), F.struct("_d2", tie)).alias("_b"))
    return best.select(item_key, F.col(f"_b.{dict_key}").alias(dict_key), F.col(f"_b.{tie}").alias(tie),
                       F.sqrt(F.col("_b._d2").cast("double")).alias("distance"))


def nearest_points(df: DataFrame, lat: str, lon: str, places: DataFrame, place_key: str, keep: Keep,
                   k: int = 3, inline: int = INLINE_LIMIT) -> DataFrame:
    """The ``k`` places nearest to each row by Euclidean distance in degrees, ties to the smaller key.

    Up to ``inline`` places travel inside the plan and each row ranks them all in its
    own task. More places are searched through a grid, once per distinct location.
    Returns (rows..., rank, place_key, distance).
    """
    columns = df.columns
    if places.count() > inline:
        return _nearest_on_grid(df, lat, lon, places, place_key, keep, k)
    key_type = dict(places.dtypes)[place_key]
    rows = places.select(place_key, "plat", "plon").collect()
    arr = F.array(*[F.struct(F.lit(r[0]).cast(key_type).alias("k"), F.lit(float(r[1])).alias("lat"),
                             F.lit(float(r[2])).alias("lon")) for r in rows])
    dist = F.transform(arr, lambda p: F.struct(
        F.sqrt(F.pow(F.col(lat) - p["lat"], 2) + F.pow(F.col(lon) - p["lon"], 2)).alias("d"),
        p["k"].alias("k")))
    top = F.slice(F.array_sort(dist), 1, k)
    return df.select("*", F.posexplode(top).alias("_r", "_p")).select(
        *columns, (F.col("_r") + 1).cast("int").alias("rank"), F.col("_p.k").alias(place_key),
        F.col("_p.d").alias("distance"))


def _nearest_on_grid(df: DataFrame, lat: str, lon: str, places: DataFrame, place_key: str, keep: Keep, k: int) -> DataFrame:
    spots = df.select(F.col(lat).alias("lat"), F.col(lon).alias("lon")).dropna().distinct()
    spots = keep(spots.withColumn("point", F.monotonically_increasing_id()), "spots")
    at = places.select(F.col(place_key).alias("point"), F.col("plat").alias("lat"), F.col("plon").alias("lon"), F.lit(1).alias("weight"))
    near = nearest(spots, at, ["lat", "lon"], k, keep, start=0.5)
    exact = F.sqrt(F.pow(F.col("q_lat") - F.col("lat"), 2) + F.pow(F.col("q_lon") - F.col("lon"), 2))
    order = Window.partitionBy("q_point").orderBy("distance", "point")
    ranked = (near.withColumn("distance", exact).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
              .select("q_lat", "q_lon", "rank", F.col("point").alias(place_key), "distance"))
    return df.join(ranked, (F.col(lat) == F.col("q_lat")) & (F.col(lon) == F.col("q_lon"))).drop("q_lat", "q_lon")
