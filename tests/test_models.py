"""Models: output shape and ranges, and held-out quality against simple baselines."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_dir
from scanlytics.plans import models as M
from scanlytics.sources.tables import Warehouse


def test_riskscore_output_covers_catalogue_and_fills(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    vulns = wh.vulnerabilities
    out = M.missing_riskscore_model(spark, data_dir("sf0.01"))
    assert out.columns == ["vulnerability_id", "riskscore", "predicted", "filled", "held_out"]
    assert out.count() == vulns.count()
    assert out.where((F.col("predicted") < 0) | (F.col("predicted") > 1000) | F.col("predicted").isNull()).count() == 0
    assert out.where(F.col("riskscore").isNotNull() & (F.col("filled") != F.col("riskscore"))).count() == 0
    assert out.where(F.col("riskscore").isNull() & (F.col("filled") != F.col("predicted"))).count() == 0


def test_riskscore_held_out_error_is_reported(spark):
    vulns = Warehouse(spark, data_dir("sf0.01")).vulnerabilities
    scored = M.score_riskscores(M.fit_riskscore_model(vulns), vulns)
    row = M.riskscore_holdout_errors(vulns, scored).first()
    assert row["held_out"] > 0
    assert row["model_mae"] < row["median_mae"]
    assert scored.where("held_out").count() == row["held_out"]
    assert scored.where("held_out and riskscore is null").count() == 0


def test_held_out_fold_is_about_a_fifth(spark):
    vulns = Warehouse(spark, data_dir("sf0.1")).vulnerabilities
    share = vulns.agg(F.avg(M.is_held_out(F.col("vulnerability_id")).cast("double"))).first()[0]
    assert 0.15 < share < 0.25


def test_persistence_model_beats_chance_on_held_out_assets(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    examples = M.persistence_examples(wh).cache()
    model = M.fit_persistence_model(examples)
    test = M.persistence_scores(model, examples.where(F.col("label").isNotNull() & M.is_held_out(F.col("asset_id"))))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    assert auc > 0.55


def test_persistence_scores_every_current_finding(spark):
    source = data_dir("sf0.01")
    out = M.finding_persistence_model(spark, source)
    from scanlytics.plans import exposure

    assert out.count() == exposure.current_findings(spark, source).count()
    assert out.where((F.col("persist_probability") < 0) | (F.col("persist_probability") > 1)).count() == 0


def test_persistence_learns_from_clean_scans(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    examples = M.persistence_examples(wh)
    found = wh.findings.select("asset_id", F.col("scan_id").alias("next_scan_id")).distinct()
    fixed_at_once = examples.join(found, ["asset_id", "next_scan_id"], "left_anti").where("next_scan_id is not null")
    assert fixed_at_once.count() > 0
    assert fixed_at_once.where("label != 0").count() == 0
