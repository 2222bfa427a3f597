"""Current-row selection for a feed with resends, corrections and late rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardline.operators import current as C

H = dt.datetime(2026, 3, 1, 10)


def feed(spark, rows):
    return spark.createDataFrame(rows, "snapshot_id long, encounter_id long, snapshot_hour timestamp, "
                                       "received_ts timestamp, pulse string")


def test_latest_received_wins_and_resends_collapse(spark):
    late = H + dt.timedelta(days=2)
    rows = [(1, 7, H, H, "80"), (1, 7, H, H, "80"),            # a whole-row resend
            (2, 7, H, H + dt.timedelta(hours=1), "95"),        # a correction, received later
            (3, 7, H + dt.timedelta(hours=1), late, "70"),     # a late arrival of the next hour
            (4, 8, H, H, "60"), (5, 8, H, H, "61")]            # same received time: larger id wins
    cur = C.current_snapshots(feed(spark, rows)).orderBy("encounter_id", "snapshot_hour").collect()
    assert [(r["encounter_id"], r["snapshot_id"], r["pulse"]) for r in cur] == [
        (7, 2, "95"), (7, 3, "70"), (8, 5, "61")]
    v = C.snapshot_versions(feed(spark, rows)).filter("encounter_id = 7 AND snapshot_id = 2").first()
    assert (v["n_versions"], v["n_rows"]) == (2, 3)


def test_order_of_rows_does_not_matter(spark):
    rows = [(i, i % 5, H + dt.timedelta(hours=i % 3), H + dt.timedelta(minutes=i), str(i))
            for i in range(60)]
    a = C.current_snapshots(feed(spark, rows)).select("snapshot_id").orderBy("snapshot_id").collect()
    b = C.current_snapshots(feed(spark, list(reversed(rows))).repartition(5)) \
        .select("snapshot_id").orderBy("snapshot_id").collect()
    assert a == b


def test_labels_use_the_latest_outcome_and_the_24h_window(spark):
    snaps = spark.createDataFrame([(1, H), (1, H - dt.timedelta(hours=30)), (2, H)],
                                  "encounter_id long, snapshot_hour timestamp")
    outs = spark.createDataFrame([
        (1, "Expired", H + dt.timedelta(hours=24), H, "ADT"),
        (2, "Expired", H + dt.timedelta(hours=3), H, "ADT"),
        (2, "Home", None, H + dt.timedelta(days=1), "CORRECTION")],
        "encounter_id long, disposition string, death_ts timestamp, recorded_ts timestamp, source string")
    got = C.attach_labels(snaps, outs).orderBy("encounter_id", "snapshot_hour").collect()
    assert [r["label"] for r in got] == [0, 1, 0]
