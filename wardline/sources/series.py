"""Series cells: regular tab-delimited steps and irregular timestamped items.

Regular cells hold one value per step. Irregular cells start with a
completeness flag ('0' means truncated), followed by items of the form
'yyyy-MM-dd HH:mm:ss' U+001D value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.measure import WHOLE_NUMBER

ITEM_SEP = "\t"
TIME_SEP = "\u001d"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def as_number(text):
    """The text as a double when it is a plain number, else null."""
    t = F.trim(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("double"))


def steps(cell) -> F.Column:
    """The tab-separated steps of a cell; null cells have none."""
    return F.split(F.col(cell), ITEM_SEP, -1)


def unpack_regular(feed: DataFrame) -> DataFrame:
    """One row per step of each regular cell: (cell_id, step, request_id, entity, feature, value)."""
    reg = feed.filter((F.col("kind") == "regular") & F.col("cell").isNotNull())
    return reg.select("cell_id", F.posexplode(steps("cell")).alias("step", "_t"), "request_id",
                      "entity", "feature").select(
        "cell_id", F.col("step").cast("int"), "request_id", "entity", "feature",
        as_number(F.col("_t")).alias("value"))


def align_regular(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep entities whose regular cells all have their request's full length.

    Returns (kept rows with series_length, dropped (request_id, entity, ...)).
    L is the request's longest regular cell; an entity is kept when every one
    of its regular cells in the request has length L and L > 0.
    """
    reg = feed.filter(F.col("kind") == "regular").withColumn(
        "_len", F.when(F.col("cell").isNull(), 0).otherwise(F.size(steps("cell"))))
    req = reg.groupBy("request_id").agg(F.max("_len").alias("series_length"))
    ent = reg.groupBy("request_id", "entity").agg(F.min("_len").alias("_min"), F.max("_len").alias("_max"))
    checked = ent.join(req, "request_id").withColumn(
        "_keep", (F.col("_min") == F.col("series_length")) & (F.col("_max") == F.col("series_length"))
        & (F.col("series_length") > 0))
    keep = checked.filter("_keep").select("request_id", "entity", "series_length")
    dropped = checked.filter(~F.col("_keep")).select(
        "request_id", "entity", F.col("_min").alias("shortest"), "series_length")
    rows = unpack_regular(reg.join(keep, ["request_id", "entity"], "left_semi")).join(
        keep, ["request_id", "entity"])
    return rows.select("request_id", "entity", "feature", "cell_id", "step", "value",
                       F.col("series_length").cast("int")), dropped


def parse_irregular(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Expand irregular cells into (cell_id, seq, entity, feature, ts, value).

    A cell is rejected (second frame, with a reason) when its flag is '0', or
    any item lacks the time separator, has a bad timestamp or a non-numeric
    value. Accepted cells give one row per item; a flag-only cell gives none.
    """
    irr = feed.filter((F.col("kind") == "irregular") & F.col("cell").isNotNull())
    parts = steps("cell")
    items = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    parsed = F.transform(items, lambda it: F.struct(
        F.instr(it, TIME_SEP).alias("_at"),
        F.substring_index(it, TIME_SEP, 1).alias("_ts"),
        F.substring_index(it, TIME_SEP, -1).alias("_val")))
    typed = F.transform("_items", lambda s: F.struct(
        (s["_at"] > 0).alias("has_sep"),
        F.when(s["_ts"].rlike(TIME_SHAPE), s["_ts"].try_cast("timestamp_ntz")).alias("ts"),
        as_number(s["_val"]).alias("value")))
    df = irr.withColumn("_items", parsed).withColumn("_typed", typed)
    reason = (F.when(F.element_at(parts, 1) == "0", "truncated")
              .when(F.exists("_typed", lambda s: ~s["has_sep"]), "missing_separator")
              .when(F.exists("_typed", lambda s: s["ts"].isNull()), "bad_timestamp")
              .when(F.exists("_typed", lambda s: s["value"].isNull()), "bad_value"))
    df = df.withColumn("reason", reason)
    accepted = df.filter(F.col("reason").isNull()).select(
        "cell_id", F.posexplode("_typed").alias("_i", "_s"), "entity", "feature").select(
        "cell_id", (F.col("_i") + 1).cast("int").alias("seq"), "entity", "feature",
        F.col("_s.ts").alias("ts"), F.col("_s.value").alias("value"))
    rejects = df.filter(F.col("reason").isNotNull()).select(
        "cell_id", "request_id", "entity", "feature", "reason")
    return accepted, rejects


def pack_regular(rows: DataFrame) -> DataFrame:
    """Join unpacked steps back into one tab-joined cell per (request_id, entity, feature).

    Steps are ordered by (cell_id, step); a null value is written as ''.
    """
    text = F.col("value").cast("string")
    plain = F.regexp_replace(F.col("value").try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    text = F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)
    g = rows.groupBy("request_id", "entity", "feature").agg(
        F.array_sort(F.collect_list(F.struct("cell_id", "step",
                                             F.coalesce(text, F.lit(""))
                                             .alias("text")))).alias("_s"))
    return g.select("request_id", "entity", "feature",
                    F.array_join(F.transform("_s", lambda s: s["text"]), ITEM_SEP).alias("cell"),
                    F.size("_s").cast("int").alias("n_steps"))
