"""Lookup jobs: patient homes, drug classes, request field names and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import current as C
from wardline.operators import lookup as L
from wardline.plans import sqlparts as S
from wardline.sources import payload
from wardline.session import output_path
from wardline.sources import store
from wardline.sources.tables import read_table

UNKNOWN_HOMES = ["", "unknown", "9999999"]


def geo_by_zip(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's home located by postal code."""
    p = read_table(spark, base, "patients").select("patient_id", "home_location")
    z = L.zip_lookup(p, "home_location", read_table(spark, base, "zip_locations"))
    return z.select("patient_id", "zip", F.col("zip_lat").alias("latitude"),
                    F.col("zip_lon").alias("longitude"))


def geo_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Patients whose home is a state code or name, at the mean of that state's postal points."""
    p = read_table(spark, base, "patients").select("patient_id", "home_location")
    s = L.state_lookup(p, "home_location", read_table(spark, base, "zip_locations"))
    return s.select("patient_id", F.col("state_match").alias("state_code"),
                    F.col("state_lat").alias("latitude"), F.col("state_lon").alias("longitude"))


def geo_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Patients whose home is 'City, State', at the mean of that city's postal points."""
    p = read_table(spark, base, "patients").select("patient_id", "home_location")
    c = L.city_lookup(p, "patient_id", "home_location", read_table(spark, base, "zip_locations"))
    return c.select("patient_id", "city", F.col("city_state").alias("state_code"),
                    F.col("city_lat").alias("latitude"), F.col("city_lon").alias("longitude"))


def geocoded(spark: SparkSession, base: str) -> DataFrame:
    """Every patient's home by postal code, then state, then city, with the method used."""
    zips = read_table(spark, base, "zip_locations")
    p = read_table(spark, base, "patients").select("patient_id", "home_location")
    g = L.zip_lookup(p, "home_location", zips)
    g = L.state_lookup(g, "home_location", zips)
    g = L.city_lookup(g, "patient_id", "home_location", zips)
    t = F.trim(F.col("home_location"))
    unknown = F.col("home_location").isNull() | F.lower(t).isin(UNKNOWN_HOMES)
    method = (F.when(unknown, "unmatched")
              .when(F.col("zip_lat").isNotNull(), "zip")
              .when(t.rlike(r"^\d+$"), "unmatched")
              .when(F.col("state_lat").isNotNull(), "state")
              .when(F.col("city_lat").isNotNull(), "city")
              .otherwise("unmatched"))
    g = g.withColumn("method", method)
    pick = {"zip": ("zip_lat", "zip_lon"), "state": ("state_lat", "state_lon"), "city": ("city_lat", "city_lon")}
    lat = F.coalesce(*[F.when(F.col("method") == m, F.col(a)) for m, (a, _) in pick.items()])
    lon = F.coalesce(*[F.when(F.col("method") == m, F.col(b)) for m, (_, b) in pick.items()])
    return g.select("patient_id", "method", lat.alias("latitude"), lon.alias("longitude"))


def geocode(spark: SparkSession, base: str) -> DataFrame:
    return geocoded(spark, base)


def knn_join(spark: SparkSession, base: str, k: int = 3, inline: int = L.INLINE_LIMIT) -> DataFrame:
    """The k departments nearest to each geocoded patient home."""
    homes = geocoded(spark, base).filter(F.col("latitude").isNotNull())
    zips = read_table(spark, base, "zip_locations")
    depts = read_table(spark, base, "departments").join(zips, "zip").select(
        "department_id", F.col("latitude").alias("plat"), F.col("longitude").alias("plon"))
    out = L.nearest_points(homes, "latitude", "longitude", depts, "department_id",
                           lambda df, name: store.publish(df, output_path(spark, f"knn_join/{name}", base)), k, inline)
    return out.select("patient_id", "rank", "department_id", "distance")


def code_to_label(spark: SparkSession, base: str) -> DataFrame:
    """The integer class code in each order's dirty class text and its label ('' if unknown)."""
    orders = read_table(spark, base, "med_orders").select("med_order_id", L.first_int("pharm_class").alias("code"))
    dim = read_table(spark, base, "drug_classes")
    return orders.join(L.checked_broadcast(dim), "code", "left").select(
        "med_order_id", "code", F.coalesce("label", F.lit("")).alias("label"))


def label_fuzzy_join(spark: SparkSession, base: str) -> DataFrame:
    """Each order's free-text class matched to the nearest dictionary label by word counts.

    Distinct texts are matched once and joined back to the orders.
    """
    orders = read_table(spark, base, "med_orders").select("med_order_id", "pharm_class")
    texts = orders.select("pharm_class").distinct().filter(F.col("pharm_class").isNotNull())
    items = L.word_counts(texts, "pharm_class", "pharm_class")
    dim = read_table(spark, base, "drug_classes")
    words = L.word_counts(dim, "code", "label").join(dim.select("code", "label"), "code")
    best = L.nearest_by_counts(items, "pharm_class", words.withColumnRenamed("label", "_label"),
                               "_label", "code")
    out = orders.join(best, "pharm_class", "left")
    return out.select("med_order_id", F.coalesce("code", F.lit(0)).cast("int").alias("code"),
                      F.coalesce("_label", F.lit("")).alias("label"), "distance")


def name_match_join(spark: SparkSession, base: str) -> DataFrame:
    """For each request field name with no matching snapshot column, the nearest column name."""
    parsed = payload.parse_bodies(read_table(spark, base, "requests"))
    names = parsed.filter(F.col("_v").isNotNull()).select(
        F.explode(F.map_keys("columns")).alias("source_name")).distinct()
    targets = spark.createDataFrame([(c,) for c in read_table(spark, base, "snapshots").columns],
                                    "target_name string")
    unmatched = names.join(F.broadcast(targets), names.source_name == targets.target_name, "left_anti")
    items = L.char_counts(unmatched, "source_name", "source_name")
    dims = L.char_counts(targets, "target_name", "target_name").withColumn("_tie", F.col("target_name"))
    best = L.nearest_by_counts(items, "source_name", dims.withColumnRenamed("target_name", "_t"), "_t", "_tie")
    return best.select("source_name", F.col("_t").alias("target_name"), "distance")


KEY_SEP = " : "


def composite_key(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot keys joined into one text key and split back, with collision flags."""
    cur = C.current_snapshots(read_table(spark, base, "snapshots"), by_encounter=False)
    parts = [F.col("patient_id").cast("string"), F.col("encounter_id").cast("string"),
             F.date_format("snapshot_hour", "yyyy-MM-dd HH:mm:ss")]
    keyed = cur.select(F.concat_ws(KEY_SEP, *[F.coalesce(p, F.lit("")) for p in parts]).alias("key"),
                       F.exists(F.array(*parts), lambda p: F.coalesce(p.contains(KEY_SEP), F.lit(False)))
                       .alias("collision"))
    sp = F.split("key", KEY_SEP)
    return keyed.select("key", sp[0].try_cast("bigint").alias("patient_id"),
                        sp[1].try_cast("bigint").alias("encounter_id"),
                        F.try_to_timestamp(sp[2], F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
                        .alias("snapshot_hour"), "collision")


def text_concat(spark: SparkSession, base: str) -> DataFrame:
    """An encounter's class and age texts joined into one document, nulls as ''."""
    e = read_table(spark, base, "encounters")
    return e.select("encounter_id", F.concat(F.coalesce("patient_class", F.lit("")), F.lit(KEY_SEP),
                                             F.coalesce("age_at_admission", F.lit(""))).alias("doc"))


# Reference SQL (DuckDB) restating the lookups above over the raw tables.
GEO_BY_ZIP_SQL = """WITH p AS (
  SELECT patient_id, CASE WHEN regexp_matches(trim(home_location), '^[0-9]{5}(-[0-9]{4})?$')
                          THEN CAST(substr(trim(home_location), 1, 5) AS INT) END AS zip
  FROM patients)
SELECT patient_id, p.zip, z.latitude, z.longitude
FROM p LEFT JOIN zip_locations z ON p.zip = z.zip"""

CODE_TO_LABEL_SQL = """WITH o AS (
  SELECT med_order_id, TRY_CAST(nullif(regexp_extract(coalesce(pharm_class, ''), '([0-9]+)', 1), '') AS INT)
         AS code FROM med_orders)
SELECT med_order_id, o.code, coalesce(d.label, '') AS label
FROM o LEFT JOIN drug_classes d ON o.code = d.code"""


def _norm_sql(col: str) -> str:
    """Lower-cased, every non-alphanumeric character a space, spaces collapsed, trimmed."""
    return (f"trim(regexp_replace(regexp_replace(lower({col}), '[^\\p{{L}}\\p{{Nd}}]', ' ', 'g'), "
            f"'\\s+', ' ', 'g'))")


GEO_BY_STATE_SQL = f"""WITH st AS (
  SELECT state_code, any_value(state_name) AS state_name, avg(latitude) AS lat, avg(longitude) AS lon
  FROM zip_locations GROUP BY state_code),
keys AS (SELECT {_norm_sql('state_code')} AS k, state_code, lat, lon FROM st
         UNION SELECT {_norm_sql('state_name')}, state_code, lat, lon FROM st)
SELECT p.patient_id, k.state_code, k.lat AS latitude, k.lon AS longitude
FROM patients p LEFT JOIN keys k ON {_norm_sql('p.home_location')} = k.k"""

COMPOSITE_KEY_SQL = f"""WITH {S.CURRENT},
k AS (SELECT CAST(patient_id AS VARCHAR) || ' : ' || CAST(encounter_id AS VARCHAR) || ' : '
             || strftime(snapshot_hour, '%Y-%m-%d %H:%M:%S') AS key FROM cur)
SELECT key, TRY_CAST(string_split(key, ' : ')[1] AS BIGINT) AS patient_id,
       TRY_CAST(string_split(key, ' : ')[2] AS BIGINT) AS encounter_id,
       TRY_CAST(string_split(key, ' : ')[3] AS TIMESTAMP) AS snapshot_hour, false AS collision
FROM k"""

TEXT_CONCAT_SQL = """SELECT encounter_id, coalesce(patient_class, '') || ' : ' || coalesce(age_at_admission, '') AS doc
FROM encounters"""
