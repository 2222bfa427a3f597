"""Pieces of plain SQL (DuckDB dialect) that restate what the jobs compute.

The reference SQL of each job is built from these pieces, beside the job's
code, and the tests run it over the same Parquet tables to check the Spark
result independently.
"""

from __future__ import annotations

from wardline.functions.measure import SIGNED, WHOLE_NUMBER

# Current snapshots: the latest received row per (encounter_id, snapshot_hour), ties to the larger id.
CURRENT = """cur AS (
  SELECT * FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY encounter_id, snapshot_hour
                             ORDER BY received_ts DESC, snapshot_id DESC) = 1)"""

# Current outcome per encounter: the row recorded last.
CURRENT_OUTCOME = """cur_out AS (
  SELECT encounter_id, death_ts FROM outcomes
  QUALIFY row_number() OVER (PARTITION BY encounter_id
                             ORDER BY recorded_ts DESC,
                                      (upper(trim(source)) = 'CORRECTION') DESC,
                                      death_ts DESC NULLS LAST) = 1)"""


def label_of(hour: str = "c.snapshot_hour", death: str = "o.death_ts") -> str:
    """1 when death falls in (hour, hour + 24 h], else 0."""
    return (f"CASE WHEN {death} > {hour} AND {death} <= {hour} + INTERVAL 24 HOUR "
            f"THEN 1 ELSE 0 END")


def numeric(col: str) -> str:
    """The numeric cleaner: the whole trimmed text if it is a number, else its first signed number."""
    t = f"trim({col})"
    whole = f"CASE WHEN regexp_matches({t}, '{WHOLE_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END"
    sign = f"regexp_extract({t}, '{SIGNED}', 1)"
    body = f"replace(regexp_extract({t}, '{SIGNED}', 2), ',', '')"
    first = f"CASE WHEN {body} <> '' THEN TRY_CAST({sign} || {body} AS DOUBLE) END"
    return f"coalesce({whole}, {first})"


def first_number(col: str) -> str:
    """The first unsigned decimal in the text as a double, or null."""
    s = f"regexp_extract(coalesce({col}, ''), '(\\d+(?:\\.\\d+)?)', 1)"
    return f"CASE WHEN {s} <> '' THEN TRY_CAST({s} AS DOUBLE) END"


def temp_f(col: str) -> str:
    x = first_number(col)
    return (f"CASE WHEN {x} > 0 AND {x} < 50 THEN {x} * 9 / 5 + 32 "
            f"WHEN {x} >= 50 AND {x} < 130 THEN {x} END")


def long_union(source: str, cols: list[str], value=lambda c: c, keys: str = "") -> str:
    """(keys, feature, value) rows of ``source``, one per column, as a UNION ALL."""
    k = f"{keys}, " if keys else ""
    return "\n  UNION ALL ".join(
        f"SELECT {k}'{c}' AS feature, CAST({value(c)} AS DOUBLE) AS value FROM {source}"
        for c in cols)


# Stored scores with a real value, labelled by the encounter's current outcome.
SCORED = CURRENT_OUTCOME + """,
s AS (SELECT l.*, """ + label_of("l.snapshot_hour", "o.death_ts") + """ AS label
      FROM score_log l LEFT JOIN cur_out o USING (encounter_id)
      WHERE l.score IS NOT NULL AND NOT isnan(l.score))"""


def confusion(pred: str = "score > 0.2", by: str = "model_name") -> str:
    """Confusion cells per group, as a SELECT over the scored set ``s``."""
    return f"""SELECT {by}, count(*) AS n_obs, sum(score) AS sum_score, sum(label) AS sum_label,
       count(*) FILTER (WHERE {pred} AND label = 1) AS tp,
       count(*) FILTER (WHERE {pred} AND label = 0) AS fp,
       count(*) FILTER (WHERE NOT ({pred}) AND label = 0) AS tn,
       count(*) FILTER (WHERE NOT ({pred}) AND label = 1) AS fn
FROM s GROUP BY {by}"""


def auc(by: str = "model_name") -> str:
    """Mann-Whitney AUC per group with ties counted half, from average ranks over ``s``."""
    return f"""SELECT {by}, CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
         (sum(CASE WHEN label = 1 THEN avg_rank END) - sum(label) * (sum(label) + 1) / 2.0)
         / (sum(label) * sum(1 - label)) END AS auc,
       sum(label) AS n_pos, sum(1 - label) AS n_neg
FROM (SELECT {by}, label,
             rank() OVER (PARTITION BY {by} ORDER BY score)
             + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2.0 AS avg_rank
      FROM s) GROUP BY {by}"""


def ratio(num: str, den: str, undefined: str = "NULL") -> str:
    return f"CASE WHEN ({den}) = 0 THEN {undefined} ELSE CAST({num} AS DOUBLE) / ({den}) END"


def nth_number(col: str, n: int) -> str:
    """The n-th (1-based) unsigned decimal in the text as a double, or null."""
    return (f"TRY_CAST(regexp_extract_all(coalesce({col}, ''), '(\\d+(?:\\.\\d+)?)', 1)[{n}] "
            f"AS DOUBLE)")


def weight_lb(col: str) -> str:
    """Pounds from weight text with kg, g, lb(s) [+ oz] or oz units; a bare number is pounds."""
    t = f"lower(trim(coalesce({col}, '')))"

    def grab(pattern: str, idx: int = 1) -> str:
        s = f"regexp_extract({t}, '{pattern}', {idx})"
        return f"CASE WHEN {s} <> '' THEN TRY_CAST({s} AS DOUBLE) END"
    num = "(\\d+(?:\\.\\d+)?)"
    kg, g = grab(f"{num}\\s*kg\\b"), grab(f"{num}\\s*g\\b")
    lb_pat = f"{num}\\s*lbs?(?:\\s*{num}\\s*oz)?"
    lb, lb_oz = grab(lb_pat, 1), grab(lb_pat, 2)
    oz = grab(f"{num}\\s*oz\\b")
    with_unit = (f"CASE WHEN {kg} IS NOT NULL THEN {kg} * 2.204623 "
                 f"WHEN {g} IS NOT NULL THEN {g} / 1000 * 2.204623 "
                 f"WHEN {lb} IS NOT NULL THEN {lb} + coalesce({lb_oz}, 0) / 16 "
                 f"WHEN {oz} IS NOT NULL THEN {oz} / 16 END")
    bare = f"CASE WHEN regexp_matches({t}, '^\\d+(?:\\.\\d+)?$') THEN TRY_CAST({t} AS DOUBLE) END"
    checked = f"CASE WHEN ({with_unit}) >= 0 AND ({with_unit}) < 551 THEN ({with_unit}) END"
    return f"coalesce({bare}, {checked})"
