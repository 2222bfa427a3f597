"""Each job against plain SQL that restates it, over the same tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from wardline.plans import evaluation as EV
from wardline.plans import features as FE
from wardline.plans import lookups as LK
from wardline.plans import scoring as SC
from wardline.plans import snapshots as SN

CASES = [
    ("sparse_stddev", FE.sparse_stddev, FE.SPARSE_STDDEV_SQL),
    ("impute_simple", FE.impute_simple, FE.SIMPLE_STATS_SQL),
    ("missing_indicator", FE.missing_indicator, FE.MISSING_INDICATOR_SQL),
    ("encode_onehot", FE.encode_onehot, FE.ONE_HOT_SQL),
    ("encode_ordinal", FE.encode_ordinal, FE.ORDINAL_SQL),
    ("discretize", FE.discretize, FE.DISCRETIZE_SQL),
    ("scale_standard", FE.scale_standard, FE.STANDARD_SCALE_SQL),
    ("scale_robust", FE.scale_robust, FE.ROBUST_SCALE_SQL),
    ("class_weights", FE.class_weights, FE.CLASS_WEIGHTS_SQL),
    ("feature_scores", FE.feature_scores, FE.ANOVA_F_SQL),
    ("select_variance", FE.select_variance, FE.VARIANCE_SQL),
    ("split_kfold", FE.split_kfold, FE.KFOLD_SQL),
    ("split_time", FE.split_time, FE.TIME_SPLIT_SQL),
    ("covariance", FE.covariance, FE.COVARIANCE_SQL),
    ("class_performance", EV.class_performance, EV.CLASS_PERFORMANCE_SQL),
    ("diagnostic_rates", EV.diagnostic_rates, EV.DIAGNOSTIC_RATES_SQL),
    ("confusion_matrix", EV.confusion_matrix, EV.CONFUSION_MATRIX_SQL),
    ("agreement_metrics", EV.agreement_metrics, EV.AGREEMENT_SQL),
    ("loss_metrics", EV.loss_metrics, EV.LOSS_SQL),
    ("calibration_curve", EV.calibration_curve, EV.CALIBRATION_SQL),
    ("roc_auc", EV.roc_auc, EV.ROC_AUC_SQL),
    ("outcomes_per_hundred", EV.outcomes_per_hundred, EV.OUTCOMES_PER_HUNDRED_SQL),
    ("score_summary", EV.score_summary, EV.SCORE_SUMMARY_SQL),
    ("cutoff_sweep", EV.cutoff_sweep, EV.CUTOFF_SWEEP_SQL),
    ("snapshot_ingest", SN.snapshot_ingest, SN.SNAPSHOT_INGEST_SQL),
    ("labelled_snapshots", SN.labelled_snapshots, SN.LABELLED_SNAPSHOTS_SQL),
    ("outcome_merge", SN.outcome_merge, SN.OUTCOME_MERGE_SQL),
    ("clean_pressure", SN.clean_pressure, SN.CLEAN_PRESSURE_SQL),
    ("clean_temperature", SN.clean_temperature, SN.CLEAN_TEMPERATURE_SQL),
    ("clean_weight", SN.clean_weight, SN.CLEAN_WEIGHT_SQL),
    ("clean_numeric", SN.clean_numeric, SN.CLEAN_NUMERIC_SQL),
    ("fit_baseline", SC.fit_baseline, SC.FIT_BASELINE_SQL),
    ("category_whitelist", SN.category_whitelist, SN.CATEGORY_WHITELIST_SQL),
    ("boolean_convert", SN.boolean_convert, SN.BOOLEAN_CONVERT_SQL),
    ("trailing_extrema", SN.trailing_extrema, SN.TRAILING_EXTREMA_SQL),
    ("lag_windows", SN.lag_windows, SN.LAG_WINDOWS_SQL),
    ("entity_performance", EV.entity_performance, EV.ENTITY_PERFORMANCE_SQL),
    ("class_report", EV.class_report, EV.CLASS_REPORT_SQL),
    ("missing_replace", SN.missing_replace, SN.MISSING_REPLACE_SQL),
    ("display_values", SN.display_values, SN.DISPLAY_VALUES_SQL),
    ("geo_by_zip", LK.geo_by_zip, LK.GEO_BY_ZIP_SQL),
    ("code_to_label", LK.code_to_label, LK.CODE_TO_LABEL_SQL),
    ("score_density", EV.score_density, EV.SCORE_DENSITY_SQL),
    ("split_performance", EV.split_performance, EV.SPLIT_PERFORMANCE_SQL),
    ("group_performance", EV.group_performance, EV.GROUP_PERFORMANCE_SQL),
    ("geo_by_state", LK.geo_by_state, LK.GEO_BY_STATE_SQL),
    ("composite_key", LK.composite_key, LK.COMPOSITE_KEY_SQL),
    ("text_concat", LK.text_concat, LK.TEXT_CONCAT_SQL),
]


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, mid_dir, con, name, job, sql):
    assert_same(job(spark, mid_dir), con, sql)
