"""Jobs that follow patients over time: the feed's health, what came after a note, and deaths by risk band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.current import current_outcomes, micros_between
from wardline.plans.sqlparts import CURRENT_OUTCOME
from wardline.sources.tables import read_table

HOUR = ["encounter_id", "snapshot_hour"]
BANDS = 10


def _hours(start: Column, end: Column) -> Column:
    return micros_between(start, end) / 3.6e9


def feed_health(spark: SparkSession, base: str) -> DataFrame:
    """Expected, missing, late, corrected and resent snapshot hours per day and department.

    An encounter should have a snapshot for every full hour from admission to discharge,
    or to its last snapshot while it is open. A snapshot is late if its first version
    came more than an hour after its hour.
    """
    # One shuffle serves the counts per version, per hour and per encounter.
    rows = read_table(spark, base, "snapshots").select(*HOUR, "snapshot_id", "received_ts").repartition("encounter_id")
    seen = (rows.groupBy(*HOUR, "snapshot_id").agg(F.count("*").alias("copies"), F.min("received_ts").alias("received"))
            .groupBy(*HOUR).agg(F.min("received").alias("received"), F.count("*").alias("versions"), F.max("copies").alias("copies")))
    last = seen.groupBy("encounter_id").agg(F.max("snapshot_hour").alias("last_hour"))
    stays = read_table(spark, base, "encounters").join(last, "encounter_id", "left")
    # The first full hour is the admission's own if it lies on the hour.
    first = F.date_trunc("hour", F.col("admit_ts") + F.expr("INTERVAL '59:59.999999' MINUTE TO SECOND")).cast("timestamp_ntz")
    end = F.coalesce("discharge_ts", "last_hour")
    expected = stays.where(first <= end).select(
        "encounter_id", "department_id", F.explode(F.sequence(first, end, F.expr("INTERVAL 1 HOUR"))).alias("snapshot_hour"))
    late = F.col("received") > F.col("snapshot_hour") + F.expr("INTERVAL 1 HOUR")
    return (expected.join(seen, HOUR, "left").groupBy(F.to_date("snapshot_hour").alias("day"), "department_id")
            .agg(F.count("*").alias("n_expected"), F.count_if(F.col("versions").isNull()).alias("n_missing"),
                 F.count_if(late).alias("n_late"), F.count_if(F.col("versions") > 1).alias("n_corrected"),
                 F.count_if(F.col("copies") > 1).alias("n_resent")))


def note_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """When each visit note's patient was next admitted and whether they died later.

    A patient's notes, admissions and deaths are laid out on one time line. Windows over
    it find what came before and after a note, so a patient with many notes and many
    encounters never gives all pairs of them.
    """
    encounters = read_table(spark, base, "encounters")
    deaths = current_outcomes(read_table(spark, base, "outcomes")).where("death_ts IS NOT NULL").select("encounter_id", "death_ts")
    notes = read_table(spark, base, "notes").select("patient_id", F.col("created_ts").alias("at"), F.lit(1).alias("kind"),
                                                    F.col("note_id").alias("id"))
    # Events at the very time of a note count as earlier, so they sort before it.
    admissions = encounters.select("patient_id", F.col("admit_ts").alias("at"), F.lit(0).alias("kind"), F.col("encounter_id").alias("id"),
                                   F.coalesce("discharge_ts", F.lit("9999-01-01").cast("timestamp_ntz")).alias("until"),
                                   F.struct("encounter_id", "admit_ts").alias("admission"))
    ends = encounters.join(deaths, "encounter_id").select("patient_id", F.col("death_ts").alias("at"), F.lit(0).alias("kind"),
                                                          F.col("encounter_id").alias("id"), F.col("death_ts").alias("death"))
    line = Window.partitionBy("patient_id").orderBy("at", "kind", "id")
    later = line.rowsBetween(1, Window.unboundedFollowing)
    events = (notes.unionByName(admissions, allowMissingColumns=True).unionByName(ends, allowMissingColumns=True)
              .withColumns({"stay": F.max("until").over(line.rowsBetween(Window.unboundedPreceding, 0)),
                            "next": F.first("admission", ignorenulls=True).over(later),
                            "died": F.first("death", ignorenulls=True).over(later)}))
    return events.where("kind = 1").select(
        F.col("id").alias("note_id"), "patient_id", F.coalesce(F.col("stay") > F.col("at"), F.lit(False)).alias("in_hospital"),
        F.col("next.encounter_id").alias("next_encounter_id"), _hours(F.col("at"), F.col("next.admit_ts")).alias("hours_to_admission"),
        _hours(F.col("at"), F.col("died")).alias("hours_to_death"))


def death_incidence(spark: SparkSession, base: str) -> DataFrame:
    """Share of patients who died within each number of hours after their first score, per model and risk band.

    Discharge competes with death: a discharged patient can no longer die in hospital,
    so ``incidence`` is the cumulative incidence of death and not one minus survival.
    Patients still admitted leave the count at their last scored hour.
    """
    scores = read_table(spark, base, "score_log").where(F.col("score").isNotNull() & ~F.isnan("score"))
    deaths = current_outcomes(read_table(spark, base, "outcomes")).select("encounter_id", "death_ts")
    stays = read_table(spark, base, "encounters").select("encounter_id", "discharge_ts")
    first = F.min(F.struct("snapshot_hour", (-F.col("score_id")).alias("no"), "score"))
    entered = (scores.groupBy("model_name", "encounter_id").agg(first.alias("first"), F.max("snapshot_hour").alias("last"))
               .join(stays, "encounter_id").join(deaths, "encounter_id", "left"))
    band = F.least(F.greatest(F.floor(F.col("first.score") * BANDS), F.lit(0)), F.lit(BANDS - 1)).cast("int")
    end = F.coalesce("death_ts", "discharge_ts", "last")
    ended = (entered.select("model_name", band.alias("band"), F.ceil(_hours(F.col("first.snapshot_hour"), end)).alias("hours"),
                            F.col("death_ts").isNotNull().alias("died"),
                            (F.col("death_ts").isNull() & F.col("discharge_ts").isNotNull()).alias("left"))
             .where("hours > 0").groupBy("model_name", "band", "hours")
             .agg(F.count("*").alias("n"), F.count_if("died").alias("deaths"), F.count_if("left").alias("discharges")))
    # From here on there is one row per hour of stay.
    times = Window.partitionBy("model_name", "band").orderBy("hours")
    before = times.rowsBetween(Window.unboundedPreceding, -1)
    stayed = 1 - (F.col("deaths") + F.col("discharges")) / F.col("at_risk")
    return (ended.withColumn("at_risk", F.sum("n").over(times.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("free", F.coalesce(F.product(stayed).over(before), F.lit(1.0)))
            .withColumn("incidence", F.sum(F.col("free") * F.col("deaths") / F.col("at_risk")).over(times))
            .where("deaths + discharges > 0")
            .select("model_name", "band", "hours", "at_risk", "deaths", "discharges", "incidence"))


FEED_HEALTH_SQL = """
WITH v AS (SELECT encounter_id, snapshot_hour, snapshot_id, count(*) AS copies, min(received_ts) AS received
           FROM snapshots GROUP BY ALL),
h AS (SELECT encounter_id, snapshot_hour, min(received) AS received, count(*) AS versions, max(copies) AS copies FROM v GROUP BY ALL),
e AS (SELECT encounter_id, department_id, unnest(generate_series(date_trunc('hour', admit_ts + INTERVAL '59 minutes 59.999999 seconds'),
             coalesce(discharge_ts, (SELECT max(snapshot_hour) FROM h WHERE h.encounter_id = x.encounter_id)),
             INTERVAL 1 HOUR)) AS snapshot_hour FROM encounters x)
SELECT CAST(snapshot_hour AS DATE) AS day, department_id, count(*) AS n_expected, count(*) FILTER (WHERE versions IS NULL) AS n_missing,
       count(*) FILTER (WHERE received > snapshot_hour + INTERVAL 1 HOUR) AS n_late,
       count(*) FILTER (WHERE versions > 1) AS n_corrected, count(*) FILTER (WHERE copies > 1) AS n_resent
FROM e LEFT JOIN h USING (encounter_id, snapshot_hour) GROUP BY ALL"""

NOTE_OUTCOMES_SQL = f"""
WITH {CURRENT_OUTCOME},
e AS (SELECT x.*, o.death_ts FROM encounters x LEFT JOIN cur_out o USING (encounter_id))
SELECT n.note_id, n.patient_id,
       coalesce(bool_or(e.admit_ts <= n.created_ts AND (e.discharge_ts > n.created_ts OR e.discharge_ts IS NULL)), false) AS in_hospital,
       arg_min(e.encounter_id, (e.admit_ts, e.encounter_id)) FILTER (WHERE e.admit_ts > n.created_ts) AS next_encounter_id,
       epoch_us(min(e.admit_ts) FILTER (WHERE e.admit_ts > n.created_ts)) / 3.6e9 - epoch_us(n.created_ts) / 3.6e9 AS hours_to_admission,
       epoch_us(min(e.death_ts) FILTER (WHERE e.death_ts > n.created_ts)) / 3.6e9 - epoch_us(n.created_ts) / 3.6e9 AS hours_to_death
FROM notes n LEFT JOIN e USING (patient_id) GROUP BY n.note_id, n.patient_id, n.created_ts"""

DEATH_INCIDENCE_SQL = f"""
WITH {CURRENT_OUTCOME},
s AS (SELECT model_name, encounter_id, arg_min(score, (snapshot_hour, -score_id)) AS score, min(snapshot_hour) AS entry, max(snapshot_hour) AS last
      FROM score_log WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY ALL),
t AS (SELECT model_name, CAST(least(greatest(floor(score * 10), 0), 9) AS INTEGER) AS band, o.death_ts IS NOT NULL AS died,
             o.death_ts IS NULL AND e.discharge_ts IS NOT NULL AS gone,
             CAST(ceil((epoch_us(coalesce(o.death_ts, e.discharge_ts, s.last)) - epoch_us(entry)) / 3.6e9) AS BIGINT) AS hours
      FROM s JOIN encounters e USING (encounter_id) LEFT JOIN cur_out o USING (encounter_id)),
g AS (SELECT a.model_name, a.band, a.hours, (SELECT count(*) FROM t WHERE t.model_name = a.model_name AND t.band = a.band AND t.hours >= a.hours) AS at_risk,
             a.deaths, a.discharges
      FROM (SELECT model_name, band, hours, count(*) FILTER (WHERE died) AS deaths, count(*) FILTER (WHERE gone) AS discharges
            FROM t WHERE hours > 0 GROUP BY ALL HAVING deaths + discharges > 0) a),
f AS (SELECT *, coalesce(product(1 - (deaths + discharges) / at_risk) OVER (PARTITION BY model_name, band ORDER BY hours
                                                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS free FROM g)
SELECT model_name, band, hours, at_risk, deaths, discharges,
       sum(free * deaths / at_risk) OVER (PARTITION BY model_name, band ORDER BY hours) AS incidence FROM f"""
