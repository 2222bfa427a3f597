"""Jobs over the raw hourly snapshot feed and the outcome feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import measure as M
from wardline.operators import current as C
from wardline.operators import snapshot_features as SF
from wardline.operators.windows import lag_windows as _lag_windows
from wardline.operators.windows import pair_distances as _pair_distances
from wardline.plans import sqlparts as S
from wardline.session import output_path
from wardline.sources import store
from wardline.sources.tables import MEASUREMENTS, read_table

KEY = C.SNAPSHOT_KEY


def current(spark: SparkSession, base: str, by_encounter: bool = True) -> DataFrame:
    return C.current_snapshots(read_table(spark, base, "snapshots"), by_encounter)


def snapshot_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Collapse resends and corrections into the current snapshots table and write it.

    The table keeps every raw column of the kept row plus ``n_versions`` and
    ``n_rows``. Each run writes a new complete version of the table, so a
    rerun after a stop yields the same table and never a partial one. Returns
    the key, ids and counts read back from the written version.
    """
    table = C.snapshot_versions(read_table(spark, base, "snapshots"))
    written = store.publish(table, output_path(spark, "current_snapshots", base), sort_by=KEY)
    return (written
            .select(*KEY, "snapshot_id", "patient_id", "department_id", "received_ts",
                    "n_versions", "n_rows"))


def quarantine_issues(cur: DataFrame) -> DataFrame:
    """Validation errors of current snapshots, one row per (key, column)."""
    bp_first, bp_second = M.nth_number("blood_pressure", 1), M.nth_number("blood_pressure", 2)
    temp, pulse = M.first_number("temperature"), M.first_number("pulse")
    bp_msg = (F.when(bp_first.isNull() | bp_second.isNull(), "unparsable")
              .when(~((bp_first > 0) & (bp_first < 700)), "out_of_range"))
    temp_msg = (F.when(temp.isNull(), "unparsable")
                .when(~((temp > 0) & (temp < 130)), "out_of_range"))
    pulse_msg = F.when(pulse.isNull(), "unparsable")
    checks = [("blood_pressure", bp_msg), ("temperature", temp_msg), ("pulse", pulse_msg)]
    issues = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                                F.when(M.present(c), msg).alias("message"))
                       for c, msg in checks])
    return (cur.select(*KEY, "snapshot_id", F.inline(issues))
            .filter(F.col("message").isNotNull()))


def snapshot_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Current snapshots whose vital signs fail validation, kept out of scoring.

    Accepted rows and issue rows are written apart; a key is accepted exactly
    when it has no issue, so accepted plus quarantined keys are all current keys.
    """
    cur = current(spark, base, by_encounter=False)
    issues = quarantine_issues(cur)
    issues = store.publish(issues, output_path(spark, "snapshot_issues", base))
    accepted = cur.join(issues.select(*KEY).distinct(), KEY, "left_anti")
    store.write_table(accepted, output_path(spark, "accepted_snapshots", base), sort_by=KEY)
    return issues


def clean_pressure(spark: SparkSession, base: str) -> DataFrame:
    """Systolic and diastolic numbers of both pressure columns per current snapshot."""
    return current(spark, base, False).select(*KEY, *SF.pressure_columns())


def clean_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Temperature in Fahrenheit and Celsius, the unit inferred from the size."""
    f, c = M.clean_temperature("temperature")
    return current(spark, base, False).select(*KEY, f.alias("temp_f"), c.alias("temp_c"))


def clean_weight(spark: SparkSession, base: str) -> DataFrame:
    """Weight text with mixed units in pounds and kilograms."""
    lb, kg = M.clean_weight("weight")
    return current(spark, base, False).select(*KEY, lb.alias("weight_lb"), kg.alias("weight_kg"))


def clean_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Lab and vital sign text with units and qualifiers as numbers."""
    return current(spark, base, False).select(*KEY, *[M.clean_numeric(c).alias(c)
                                                      for c in SF.NUMERIC])


def category_whitelist(spark: SparkSession, base: str) -> DataFrame:
    """Allowed upper-cased levels of the categorical observations and their codes."""
    a, ac = M.whitelist("avpu", M.AVPU_LEVELS)
    i, ic = M.whitelist("iv_device_wdl", M.IV_DEVICE_LEVELS)
    return current(spark, base, False).select(*KEY, a.alias("avpu"), ac.alias("avpu_code"),
                                              i.alias("iv_device_wdl"),
                                              ic.alias("iv_device_code"))


def boolean_convert(spark: SparkSession, base: str) -> DataFrame:
    """The coded ICU flag and sex as booleans; missing counts as false."""
    return current(spark, base, False).select(*KEY, M.truthy("icu_flag").alias("in_icu"),
                                              M.equals_code("sex", "2").alias("female"))


def missing_replace(spark: SparkSession, base: str) -> DataFrame:
    """One warning row per missing raw measurement cell, with the default that replaces it."""
    cur = current(spark, base, False)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), M.present(c).alias("_present"))
                      for c in MEASUREMENTS])
    return (cur.select(*KEY, F.inline(cells)).filter(~F.col("_present"))
            .select(*KEY, "column_name", F.lit("unspecified").alias("default_value"),
                    F.lit("warn").alias("level")))


def display_columns(fields: list[str] | None = None) -> list:
    """(feature, display text) pairs shown to a clinician for each raw input."""
    def shown(text):
        t = F.trim(text)
        return F.when(text.isNull() | (t == "") | (t == "{}"), "unspecified").otherwise(t)

    nums = M.numbers("blood_pressure")
    pairs = [("blood_pressure_sys", shown(F.try_element_at(nums, F.lit(1)))),
             ("blood_pressure_dia", shown(F.try_element_at(nums, F.lit(2))))]
    for c in (fields or MEASUREMENTS):
        if c == "blood_pressure":
            continue
        v = shown(F.col(c))
        if c == "sex":
            v = F.when(v == "2", "female").when(v == "1", "male").otherwise(v)
        pairs.append((c, v))
    return pairs


def display_values(spark: SparkSession, base: str) -> DataFrame:
    """Each current snapshot's raw inputs as text per feature, pressures split."""
    cells = F.array(*[F.struct(F.lit(n).alias("feature"), v.alias("display"))
                      for n, v in display_columns()])
    return current(spark, base, False).select(*KEY, F.inline(cells))


def trailing_extrema(spark: SparkSession, base: str) -> DataFrame:
    """Trailing min and max of heart rate, respiration, temperature and white count."""
    c = SF.cleaned(current(spark, base, True))
    out = SF.trailing_extrema(c, SF.EXTREMA_SIGNALS, SF.SPANS)
    return out.select(*KEY, *SF.extrema_columns())


def lag_windows(spark: SparkSession, base: str) -> DataFrame:
    """Two previous and current-plus-next pulse readings per current snapshot."""
    cur = current(spark, base, True).select(*KEY, M.clean_numeric("pulse").alias("pulse"))
    return _lag_windows(cur, "pulse", 2, 2).select(*KEY, "past", "ahead")


def snapshot_features(spark: SparkSession, base: str) -> DataFrame:
    """The typed model feature table of current snapshots, written and read back."""
    table = SF.feature_table(current(spark, base, True))
    return store.publish(table, output_path(spark, "snapshot_features", base), sort_by=KEY)


def labelled(spark: SparkSession, base: str, cur: DataFrame | None = None) -> DataFrame:
    cur = cur if cur is not None else current(spark, base, False)
    return C.attach_labels(cur, read_table(spark, base, "outcomes"))


def labelled_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Every current snapshot with its 24-hour death label, written as a table."""
    out = labelled(spark, base).select(*KEY, "patient_id", "department_id", "label",
                                       "hours_to_death")
    return store.publish(out, output_path(spark, "labelled_snapshots", base), sort_by=KEY)


def outcome_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the outcome feed into a stored outcomes table keyed by encounter_id.

    The stored history holds each distinct feed row once; merging appends the
    new rows to it as a new version, so merging the same feed again, or feeds
    in another order, leaves the same table. The current outcome per encounter
    is derived from the history.
    """
    feed = read_table(spark, base, "outcomes")
    path = output_path(spark, "outcome_history", base)
    prev = store.latest_version(spark, path)
    history = feed if prev is None else spark.read.schema(feed.schema).parquet(prev).unionByName(feed)
    history = history.dropDuplicates()
    written = store.write_version(history, path)
    return C.current_outcomes(spark.read.schema(feed.schema).parquet(written))


def pair_distances(spark: SparkSession, base: str) -> DataFrame:
    """Vital-sign distance between consecutive current snapshots of an encounter."""
    c = SF.cleaned(current(spark, base, True))
    return _pair_distances(c, SF.VITALS).select(*KEY, "prev_hour", "distance")


# Reference SQL (DuckDB) restating the jobs above over the raw tables.

SNAPSHOT_INGEST_SQL = f"""WITH {S.CURRENT},
v AS (SELECT encounter_id, snapshot_hour, count(DISTINCT snapshot_id) AS n_versions,
             count(*) AS n_rows FROM snapshots GROUP BY encounter_id, snapshot_hour)
SELECT encounter_id, snapshot_hour, c.snapshot_id, c.patient_id, c.department_id, c.received_ts,
       n_versions, n_rows
FROM cur c JOIN v USING (encounter_id, snapshot_hour)"""

LABELLED_SNAPSHOTS_SQL = f"""WITH {S.CURRENT}, {S.CURRENT_OUTCOME}
SELECT c.encounter_id, c.snapshot_hour, c.patient_id, c.department_id,
       CAST({S.label_of()} AS INT) AS label,
       date_diff('microsecond', c.snapshot_hour, o.death_ts) / 3.6e9 AS hours_to_death
FROM cur c LEFT JOIN cur_out o USING (encounter_id)"""

OUTCOME_MERGE_SQL = """SELECT encounter_id, upper(trim(disposition)) AS disposition,
       upper(trim(disposition)) = 'EXPIRED' OR death_ts IS NOT NULL AS died, death_ts, recorded_ts,
       count(*) OVER (PARTITION BY encounter_id) AS n_rows
FROM outcomes
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY recorded_ts DESC,
                           (upper(trim(source)) = 'CORRECTION') DESC, death_ts DESC NULLS LAST) = 1"""

CLEAN_PRESSURE_SQL = f"""WITH {S.CURRENT}
SELECT encounter_id, snapshot_hour, """ + ", ".join(
    f"CASE WHEN {S.nth_number(c, i)} > 0 AND {S.nth_number(c, i)} < 700 THEN {S.nth_number(c, i)} END "
    f"AS {c}_{part}" for c in SF.PRESSURES for i, part in ((1, "sys"), (2, "dia"))) + " FROM cur"

CLEAN_TEMPERATURE_SQL = f"""WITH {S.CURRENT},
x AS (SELECT encounter_id, snapshot_hour, {S.first_number('temperature')} AS x FROM cur)
SELECT encounter_id, snapshot_hour,
       CASE WHEN x > 0 AND x < 50 THEN x * 9 / 5 + 32 WHEN x >= 50 AND x < 130 THEN x END AS temp_f,
       CASE WHEN x > 0 AND x < 50 THEN x WHEN x >= 50 AND x < 130 THEN (x - 32) * 5 / 9 END AS temp_c
FROM x"""

CLEAN_WEIGHT_SQL = f"""WITH {S.CURRENT},
w AS (SELECT encounter_id, snapshot_hour, {S.weight_lb('weight')} AS weight_lb FROM cur)
SELECT encounter_id, snapshot_hour, weight_lb, weight_lb / 2.204623 AS weight_kg FROM w"""

CLEAN_NUMERIC_SQL = f"""WITH {S.CURRENT}
SELECT encounter_id, snapshot_hour, """ + ", ".join(
    f"{S.numeric(c)} AS {c}" for c in SF.NUMERIC) + " FROM cur"

CATEGORY_WHITELIST_SQL = f"""WITH {S.CURRENT}
SELECT encounter_id, snapshot_hour,
  CASE WHEN upper(avpu) IN ('ALERT', 'RESPONSIVE TO VOICE', 'RESPONSIVE TO PAIN', 'UNRESPONSIVE')
       THEN upper(avpu) END AS avpu,
  CAST(CASE upper(avpu) WHEN 'ALERT' THEN 1 WHEN 'RESPONSIVE TO VOICE' THEN 2
       WHEN 'RESPONSIVE TO PAIN' THEN 3 WHEN 'UNRESPONSIVE' THEN 4 END AS INT) AS avpu_code,
  CASE WHEN upper(iv_device_wdl) IN ('WDL EXCEPT (SEE ASSESSMENT)', 'WDL') THEN upper(iv_device_wdl) END
    AS iv_device_wdl,
  CAST(CASE upper(iv_device_wdl) WHEN 'WDL EXCEPT (SEE ASSESSMENT)' THEN 1 WHEN 'WDL' THEN 2 END AS INT)
    AS iv_device_code
FROM cur"""

BOOLEAN_CONVERT_SQL = f"""WITH {S.CURRENT}
SELECT encounter_id, snapshot_hour,
  coalesce(lower(trim(icu_flag)) IN ('1', 'true', 't', 'yes', 'y'), false) AS in_icu,
  coalesce(trim(sex) = '2', false) AS female
FROM cur"""

TRAILING_EXTREMA_SQL = f"""WITH {S.CURRENT},
v AS (SELECT encounter_id, snapshot_hour, epoch_us(snapshot_hour) AS t,
             {S.numeric('pulse')} AS hr, {S.numeric('respirations')} AS rr,
             {S.temp_f('temperature')} AS temp, {S.numeric('wbc')} AS wbc FROM cur)
SELECT encounter_id, snapshot_hour, """ + ",\n  ".join(
    f"{agg}({sig}) OVER (PARTITION BY encounter_id ORDER BY t "
    f"RANGE BETWEEN {h * 3_600_000_000 - 1} PRECEDING AND CURRENT ROW) AS {agg}_{sig}_{h}h"
    for agg in ("min", "max") for sig in ("hr", "rr", "temp", "wbc") for h in SF.SPANS) + """
FROM v"""

LAG_WINDOWS_SQL = f"""WITH {S.CURRENT},
v AS (SELECT encounter_id, snapshot_hour, {S.numeric('pulse')} AS pulse FROM cur),
w AS (SELECT encounter_id, snapshot_hour,
             lag(pulse, 2) OVER o AS p2, lag(pulse, 1) OVER o AS p1, pulse,
             lead(pulse, 1) OVER o AS n1,
             row_number() OVER o AS rn, count(*) OVER (PARTITION BY encounter_id) AS cnt
      FROM v WINDOW o AS (PARTITION BY encounter_id ORDER BY snapshot_hour))
SELECT encounter_id, snapshot_hour, [p2, p1] AS past, [pulse, n1] AS ahead FROM w
WHERE rn > 2 AND rn < cnt AND p2 IS NOT NULL AND p1 IS NOT NULL AND pulse IS NOT NULL
  AND n1 IS NOT NULL"""

MISSING_REPLACE_SQL = f"""WITH {S.CURRENT},
cells AS (""" + "\n  UNION ALL ".join(
    f"SELECT encounter_id, snapshot_hour, '{c}' AS column_name, {c} AS v FROM cur" for c in MEASUREMENTS) + """)
SELECT encounter_id, snapshot_hour, column_name, 'unspecified' AS default_value, 'warn' AS level
FROM cells WHERE v IS NULL OR trim(v) = '' OR trim(v) = '{}'"""


def _shown_sql(v: str) -> str:
    return f"CASE WHEN {v} IS NULL OR trim({v}) = '' OR trim({v}) = '{{}}' THEN 'unspecified' ELSE trim({v}) END"


DISPLAY_VALUES_SQL = f"""WITH {S.CURRENT},
bp AS (SELECT *, regexp_extract_all(coalesce(blood_pressure, ''), '(\\d+(?:\\.\\d+)?)', 1) AS nums FROM cur)
SELECT encounter_id, snapshot_hour, 'blood_pressure_sys' AS feature, {_shown_sql('nums[1]')} AS display FROM bp
UNION ALL SELECT encounter_id, snapshot_hour, 'blood_pressure_dia', {_shown_sql('nums[2]')} FROM bp
""" + "\n".join(
    f"UNION ALL SELECT encounter_id, snapshot_hour, '{c}', "
    + (f"CASE {_shown_sql(c)} WHEN '2' THEN 'female' WHEN '1' THEN 'male' ELSE {_shown_sql(c)} END"
       if c == "sex" else _shown_sql(c)) + " FROM cur"
    for c in MEASUREMENTS if c != "blood_pressure")
