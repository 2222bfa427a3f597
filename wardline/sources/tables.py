"""Declared schemas of the hospital tables and a reader that applies them.

Times are wall-clock timestamps without zone (``TIMESTAMP_NTZ``), so no session
time zone can shift them. Raw measurements stay text; cleaning is a later job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()

# Raw measurement columns of a snapshot, in table order.
MEASUREMENTS = [
    "blood_pressure", "arterial_pressure", "pulse", "respirations", "spo2", "temperature",
    "weight", "albumin", "base_excess", "alt_sgpt", "hemolysis_index", "wbc", "creatinine",
    "glucose", "sodium", "potassium", "rass", "gcs", "avpu", "iv_device_wdl", "icu_flag",
    "sex", "age",
]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "departments": _schema(("department_id", _L), ("department_name", _S), ("unit_type", _S),
                           ("campus", _S), ("zip", _I)),
    "zip_locations": _schema(("zip", _I), ("city", _S), ("state_code", _S), ("state_name", _S),
                             ("latitude", _D), ("longitude", _D)),
    "drug_classes": _schema(("code", _I), ("label", _S)),
    "patients": _schema(("patient_id", _L), ("mrn", _S), ("sex", _S), ("birth_date", _DATE),
                        ("home_location", _S)),
    "encounters": _schema(("encounter_id", _L), ("patient_id", _L), ("department_id", _L),
                          ("patient_class", _S), ("admit_ts", _TS), ("discharge_ts", _TS),
                          ("age_at_admission", _S)),
    "snapshots": _schema(("snapshot_id", _L), ("patient_id", _L), ("encounter_id", _L),
                         ("department_id", _L), ("snapshot_hour", _TS), ("received_ts", _TS),
                         *[(c, _S) for c in MEASUREMENTS]),
    "outcomes": _schema(("encounter_id", _L), ("disposition", _S), ("death_ts", _TS),
                        ("recorded_ts", _TS), ("source", _S)),
    "score_log": _schema(("score_id", _L), ("encounter_id", _L), ("snapshot_hour", _TS),
                         ("model_name", _S), ("score", _D), ("scored_ts", _TS)),
    "requests": _schema(("request_id", _L), ("received_ts", _TS), ("body", _S)),
    "series_feed": _schema(("cell_id", _L), ("request_id", _L), ("entity", _S), ("feature", _S),
                           ("kind", _S), ("cell", _S)),
    "notes": _schema(("note_id", _L), ("patient_id", _L), ("encounter_id", _L),
                     ("created_ts", _TS), ("text", _S)),
    "med_orders": _schema(("med_order_id", _L), ("encounter_id", _L), ("ordered_ts", _TS),
                          ("pharm_class", _S), ("dose_text", _S)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``name`` under ``base`` with its declared schema (Parquet)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_snapshot_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed, tab-separated snapshot files with every column as text."""
    schema = SCHEMAS["snapshots"]
    text = T.StructType([T.StructField(f.name, _S, True) for f in schema.fields])
    df = spark.read.csv(path, sep="\t", header=True, schema=text)
    return df.select([df[f.name].try_cast(f.dataType).alias(f.name) if f.dataType != _S
                      else df[f.name] for f in schema.fields])
