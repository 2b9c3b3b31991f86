"""Models learned from the warehouse with Spark ML: missing risk scores and finding persistence.

Features are built with DataFrame expressions and Spark ML transformers, and
models train on the executors; nothing is collected to the driver but the
fitted coefficients.  Held-out rows are chosen by a hash of the row's id,
so the split is random with respect to the data yet the same on every run
and can be recomputed by anyone checking the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlytics.functions.time import fractional_days
from scanlytics.operators import findings as FI
from scanlytics.session import checkpoint_dir
from scanlytics.sources.tables import Warehouse

HOLDOUT_FOLDS = 5
RISK_MIN, RISK_MAX = 0.0, 1000.0
TITLE_FEATURES = 1 << 10


def is_held_out(key: Column, folds: int = HOLDOUT_FOLDS) -> Column:
    """True for the one fold in ``folds`` of rows kept out of training, chosen by a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(folds)) == 0


# ------------------------------------------------------------- risk scores


def _risk_features(vulns: DataFrame) -> DataFrame:
    return vulns.select(
        "vulnerability_id",
        "riskscore",
        F.coalesce(F.col("severity"), F.lit("(none)")).alias("severity_key"),
        F.coalesce(F.col("cvss_score"), F.lit(-1.0)).alias("cvss"),
        F.col("cvss_score").isNull().cast("double").alias("cvss_missing"),
        F.coalesce(F.lower(F.col("title")), F.lit("")).alias("title_text"),
    )


def riskscore_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="severity_key", outputCol="severity_index", handleInvalid="keep"),
            OneHotEncoder(inputCol="severity_index", outputCol="severity_vec", handleInvalid="keep"),
            RegexTokenizer(inputCol="title_text", outputCol="words", pattern=r"[^a-z0-9]+"),
            HashingTF(inputCol="words", outputCol="title_vec", numFeatures=TITLE_FEATURES),
            VectorAssembler(inputCols=["severity_vec", "cvss", "cvss_missing", "title_vec"], outputCol="features"),
            # Absolute loss: the model is measured by mean absolute error, whose best constant is a median.
            GBTRegressor(featuresCol="features", labelCol="riskscore", predictionCol="raw_prediction",
                         lossType="absolute", maxIter=80, maxDepth=4, minInstancesPerNode=5, stepSize=0.05, seed=17),
        ]
    )


def fit_riskscore_model(vulns: DataFrame):
    """Fits the risk-score model on catalogue rows with a score outside the held-out fold."""
    rows = _risk_features(vulns)
    train = rows.where(F.col("riskscore").isNotNull() & ~is_held_out(F.col("vulnerability_id")))
    return riskscore_pipeline().fit(train)


def score_riskscores(model, vulns: DataFrame) -> DataFrame:
    """Every catalogue row with its predicted score, clipped to 0..1000, the stored-else-predicted score
    and whether the row has a score that was kept out of training."""
    scored = model.transform(_risk_features(vulns))
    predicted = F.least(F.greatest(F.col("raw_prediction"), F.lit(RISK_MIN)), F.lit(RISK_MAX))
    return scored.select(
        "vulnerability_id",
        "riskscore",
        predicted.alias("predicted"),
        F.coalesce(F.col("riskscore"), predicted).alias("filled"),
        (F.col("riskscore").isNotNull() & is_held_out(F.col("vulnerability_id"))).alias("held_out"),
    )


def riskscore_holdout_errors(vulns: DataFrame, scored: DataFrame) -> DataFrame:
    """Held-out mean absolute error of the model and of the per-severity training median.

    One row: model_mae, median_mae, held_out.
    """
    keyed = vulns.select("vulnerability_id", F.coalesce(F.col("severity"), F.lit("(none)")).alias("sev"), "riskscore")
    held = is_held_out(F.col("vulnerability_id"))
    medians = (
        keyed.where(F.col("riskscore").isNotNull() & ~held)
        .groupBy("sev")
        .agg(F.percentile("riskscore", 0.5).alias("median"))
    )
    test = (
        keyed.where(F.col("riskscore").isNotNull() & held)
        .join(scored.select("vulnerability_id", "predicted"), "vulnerability_id")
        .join(medians, "sev", "left")
    )
    return test.agg(
        F.avg(F.abs(F.col("predicted") - F.col("riskscore"))).alias("model_mae"),
        F.avg(F.abs(F.coalesce(F.col("median"), F.lit(0.0)) - F.col("riskscore"))).alias("median_mae"),
        F.count(F.lit(1)).alias("held_out"),
    )


def missing_riskscore_model(spark: SparkSession, source: str) -> DataFrame:
    """Learns risk scores from severity, CVSS and title words, and fills in missing ones."""
    vulns = Warehouse(spark, source).vulnerabilities
    return score_riskscores(fit_riskscore_model(vulns), vulns)


# ------------------------------------------------------- finding persistence


def persistence_examples(wh: Warehouse) -> DataFrame:
    """One row per finding of a scan, with features and whether the asset's next scan still had it.

    The next scan comes from the asset's scan calendar, which also knows a clean
    last scan, so fixing everything counts as not having the finding any more.  The label is NULL for the
    asset's last scan, whose next scan is not yet known.  Windows are per asset or per
    asset and vulnerability, so each holds one asset's history.
    """
    pairs = wh.findings.select(*FI.FINDING_KEYS).distinct()
    calendar = FI.scan_calendar(wh.asset_facts, wh.findings, wh.scans).select("asset_id", "scan_id", "position", "started", "next_scan_id")
    seen = pairs.join(calendar, ["asset_id", "scan_id"]).withColumn(
        "times_seen", F.row_number().over(Window.partitionBy("asset_id", "vulnerability_id").orderBy("position"))
    )
    later = pairs.select("asset_id", F.col("scan_id").alias("next_scan_id"), "vulnerability_id", F.lit(1.0).alias("_there"))
    first = wh.table("fact_asset_vulnerability_age", "asset_id", "vulnerability_id", "first_discovered").groupBy(
        "asset_id", "vulnerability_id"
    ).agg(F.min("first_discovered").alias("first_discovered"))
    vulns = wh.table("dim_vulnerability", "vulnerability_id", "severity", "riskscore", "cvss_score")
    return (
        seen.join(later, ["asset_id", "next_scan_id", "vulnerability_id"], "left")
        .join(first, ["asset_id", "vulnerability_id"], "left")
        .join(vulns, "vulnerability_id", "left")
        .select(
            "asset_id",
            "vulnerability_id",
            "scan_id",
            "next_scan_id",
            F.when(F.col("next_scan_id").isNotNull(), F.coalesce(F.col("_there"), F.lit(0.0))).alias("label"),
            F.coalesce(F.col("severity"), F.lit("(none)")).alias("severity_key"),
            F.coalesce(F.col("riskscore"), F.lit(-1.0)).alias("risk"),
            F.coalesce(F.col("cvss_score"), F.lit(-1.0)).alias("cvss"),
            F.log1p(F.col("times_seen").cast("double")).alias("log_times_seen"),
            F.coalesce(fractional_days(F.col("first_discovered"), F.col("started")), F.lit(0.0)).alias("days_known"),
        )
    )


def persistence_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="severity_key", outputCol="severity_index", handleInvalid="keep"),
            OneHotEncoder(inputCol="severity_index", outputCol="severity_vec", handleInvalid="keep"),
            VectorAssembler(inputCols=["severity_vec", "risk", "cvss", "log_times_seen", "days_known"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def fit_persistence_model(examples: DataFrame):
    train = examples.where(F.col("label").isNotNull() & ~is_held_out(F.col("asset_id")))
    return persistence_pipeline().fit(train)


def persistence_scores(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("persist_probability", vector_to_array(F.col("probability"))[1])


def finding_persistence_model(spark: SparkSession, source: str) -> DataFrame:
    """Probability that each current finding is still present in the asset's next scan."""
    wh = Warehouse(spark, source)
    checkpoint_dir(spark)
    examples = persistence_examples(wh).checkpoint()
    model = fit_persistence_model(examples)
    current = FI.current_findings(wh.asset_facts, wh.findings).select("asset_id", "vulnerability_id", "scan_id")
    rows = examples.join(current, ["asset_id", "vulnerability_id", "scan_id"], "left_semi")
    return persistence_scores(model, rows).select("asset_id", "vulnerability_id", "scan_id", "persist_probability")
