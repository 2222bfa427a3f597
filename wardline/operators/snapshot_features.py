"""Typed feature columns built from current snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import measure as M
from wardline.operators.windows import trailing_extrema

KEY = ["encounter_id", "snapshot_hour"]
PRESSURES = ["blood_pressure", "arterial_pressure"]
# Lab and vital columns read by the numeric cleaner, in feature order.
NUMERIC = ["pulse", "respirations", "spo2", "albumin", "base_excess", "alt_sgpt",
           "hemolysis_index", "wbc", "creatinine", "glucose", "sodium", "potassium",
           "rass", "gcs", "age"]
# Signals summarised over trailing windows: alias -> cleaned column.
EXTREMA_SIGNALS = {"hr": "pulse", "rr": "respirations", "temp": "temp_f", "wbc": "wbc"}
SPANS = (8, 24, 48)
# The vital signs used by the distance, covariance and clustering jobs.
VITALS = ["pulse", "respirations", "spo2", "temp_f"]
# Numeric features summarised by the imputation and selection jobs.
SUMMARY_FEATURES = ["pulse", "respirations", "spo2", "glucose", "sodium", "potassium",
                    "wbc", "creatinine"]


def pressure_columns() -> list:
    out = []
    for c in PRESSURES:
        s, d = M.clean_pressure(c)
        out += [s.alias(f"{c}_sys"), d.alias(f"{c}_dia")]
    return out


def cleaned(cur: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every cleaned measurement of current snapshots in one projection."""
    temp_f, temp_c = M.clean_temperature("temperature")
    lb, kg = M.clean_weight("weight")
    avpu, avpu_code = M.whitelist("avpu", M.AVPU_LEVELS)
    iv, iv_code = M.whitelist("iv_device_wdl", M.IV_DEVICE_LEVELS)
    return cur.select(
        *KEY, *(keep or []), *pressure_columns(),
        *[M.clean_numeric(c).alias(c) for c in NUMERIC],
        avpu.alias("avpu"), avpu_code.alias("avpu_code"),
        iv.alias("iv_device_wdl"), iv_code.alias("iv_device_code"),
        temp_f.alias("temp_f"), temp_c.alias("temp_c"),
        lb.alias("weight_lb"), kg.alias("weight_kg"),
        M.truthy("icu_flag").alias("in_icu"), M.equals_code("sex", "2").alias("female"))


def extrema_columns() -> list[str]:
    return [f"{agg}_{a}_{h}h" for agg in ("min", "max") for a in EXTREMA_SIGNALS for h in SPANS]


FEATURE_COLUMNS = (["blood_pressure_sys", "blood_pressure_dia", "arterial_pressure_sys",
                    "arterial_pressure_dia"] + NUMERIC + ["avpu_code", "iv_device_code"]
                   + extrema_columns() + ["temp_f", "weight_lb", "in_icu"])


def feature_table(cur: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The model feature table: cleaned values, codes, ICU flag and trailing extrema.

    ``cur`` should come from ``current_snapshots(..., by_encounter=True)`` so the
    trailing windows reuse its partitioning.
    """
    c = cleaned(cur, keep)
    c = trailing_extrema(c, EXTREMA_SIGNALS, SPANS)
    return c.select(*KEY, *(keep or []),
                    *[F.col(x).cast("double").alias(x) if x == "in_icu" else F.col(x)
                      for x in FEATURE_COLUMNS])
