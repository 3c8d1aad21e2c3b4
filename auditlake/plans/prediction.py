"""Predicting audits before year end from part-year tax data (MLlib).

Features are the sums of an entity's first ``k`` tax quarters of a calendar
year; the label is whether the entity's report for the same fiscal year was
audited.  Models train only on years before the year they score, so nothing
of the scored year leaks into training.  Training and scoring are MLlib
pipelines, i.e. distributed aggregations, not driver-side loops.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.flags import safe_ratio
from auditlake.operators.keys import rank_descending
from auditlake.plans.audit import entity_years
from auditlake.session import materialize

log = logging.getLogger(__name__)

FEATURES = ["quarters", "state_taxes", "labour_taxes", "revenue", "max_employees"]


def audit_features(tax_fact: DataFrame, reports: DataFrame, k: int = 3) -> DataFrame:
    """Per entity and year, sums of the first ``k`` quarters and the audit label.

    The label is true if any of the entity's reports for that fiscal year is
    audited, false if it has reports but none audited, NULL without reports.
    Fiscal year is matched to the calendar year even where report periods differ.
    """
    if not 1 <= k <= 3:
        raise ValueError("k must be 1, 2 or 3")
    early = tax_fact.where(F.col("quarter") <= k)
    sums = early.groupBy("entity_id", "year").agg(
        F.count_distinct("quarter").cast("int").alias("quarters"),
        F.sum("state_taxes").alias("state_taxes"),
        F.sum("labour_taxes").alias("labour_taxes"),
        F.sum("revenue").alias("revenue"),
        F.max("nr_employees").alias("max_employees"),
    )
    labels = entity_years(reports).select("entity_id", F.col("fiscal_year").alias("year"), (F.col("audited") == 1).alias("label"))
    return sums.join(labels, ["entity_id", "year"], "left")


def _signed_log(c):
    return F.signum(c) * F.log1p(F.abs(c))


def _model_inputs(features: DataFrame) -> DataFrame:
    """Numeric inputs: log-scaled amounts, head count and missing-value flags."""
    cols = []
    for name in FEATURES:
        value = F.col(name).cast("double")
        cols.append(F.coalesce(_signed_log(value), F.lit(0.0)).alias(f"f_{name}"))
        if name != "quarters":
            cols.append(F.col(name).isNull().cast("double").alias(f"m_{name}"))
    return features.select("*", *cols)


def _input_columns() -> list[str]:
    names = []
    for name in FEATURES:
        names.append(f"f_{name}")
        if name != "quarters":
            names.append(f"m_{name}")
    return names


def fit_audit_model(train: DataFrame):
    """Logistic regression on standardised inputs.

    Both classes weigh the same as in the data, so that scores add up to about the number of audits.
    """
    rows = _model_inputs(train.where(F.col("label").isNotNull())).withColumn("y", F.col("label").cast("double"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=_input_columns(), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="y", regParam=0.0001, maxIter=100),
        ]
    )
    return pipeline.fit(rows)


def score(model, rows: DataFrame) -> DataFrame:
    """``entity_id, year, label, score`` with ``score`` the audit probability."""
    scored = model.transform(_model_inputs(rows))
    return scored.select("entity_id", "year", "label", vector_to_array("probability")[1].alias("score"))


def evaluate(scores: DataFrame) -> dict:
    """Rows, positives, and areas under the precision-recall and ROC curves."""
    data = scores.where(F.col("label").isNotNull()).select(F.col("score"), F.col("label").cast("double").alias("y"))
    counts = data.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("p")).collect()[0]
    out = {"test_rows": int(counts["n"]), "positives": int(counts["p"] or 0), "auprc": None, "auroc": None}
    if 0 < out["positives"] < out["test_rows"]:
        for metric, key in (("areaUnderPR", "auprc"), ("areaUnderROC", "auroc")):
            evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y", metricName=metric)
            out[key] = float(evaluator.evaluate(data))
    return out


def predict_and_evaluate(features: DataFrame, test_year: int = 2023) -> tuple[DataFrame, dict]:
    """Train on labelled years before ``test_year``, score its labelled rows, evaluate."""
    labelled = features.where(F.col("label").isNotNull())
    model = fit_audit_model(labelled.where(F.col("year") < test_year))
    scores = materialize(score(model, labelled.where(F.col("year") == test_year)), "audit_scores")
    metrics = evaluate(scores)
    log.warning("Audit prediction for %s: %s", test_year, metrics)
    return scores, metrics


def materialised(features: DataFrame) -> DataFrame:
    """Cut the feature table's lineage once; training reads it several times.

    The table holds one row per entity and year, far fewer than the feeds.
    """
    return materialize(features, "audit_features")


def audit_prediction(features: DataFrame, test_year: int = 2023) -> DataFrame:
    """Scores of the test year; the area under the precision-recall curve is logged."""
    scores, _ = predict_and_evaluate(materialised(features), test_year)
    return scores


def audit_prediction_by_k(tax_fact: DataFrame, reports: DataFrame, test_year: int = 2023) -> DataFrame:
    """Test-year metrics of the audit model with one, two and three quarters."""
    spark = tax_fact.sparkSession
    rows = []
    for k in (1, 2, 3):
        _, m = predict_and_evaluate(materialised(audit_features(tax_fact, reports, k)), test_year)
        rows.append((k, m["test_rows"], m["positives"], m["auprc"], m["auroc"]))
    return spark.createDataFrame(rows, "k int, test_rows bigint, positives bigint, auprc double, auroc double")


def audit_risk_scores(features: DataFrame, year: int = 2024, last_train_year: int = 2023) -> DataFrame:
    """Audit probability for each entity of the running ``year``, ranked.

    ``rank`` is 1 + the number of entities with a strictly greater score.
    """
    features = materialised(features)
    labelled = features.where(F.col("label").isNotNull() & (F.col("year") <= last_train_year))
    model = fit_audit_model(labelled)
    scores = score(model, features.where(F.col("year") == year)).select("entity_id", "year", "score")
    return rank_descending(scores, "score", "rank", ["entity_id"])


def score_bands(scores: DataFrame) -> DataFrame:
    """Per tenth of the score: entities, their mean score, and how many and what share were audited."""
    band = F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int")
    counted = scores.groupBy(band.alias("band")).agg(
        F.count("*").alias("entities"), F.avg("score").alias("mean_score"), F.count_if("label").alias("audited")
    )
    return counted.withColumn("audited_share", safe_ratio(F.col("audited"), F.col("entities")))


def audit_workload_forecast(features: DataFrame, fields: DataFrame, year: int = 2024) -> DataFrame:
    """Expected audits per field of activity in the running ``year`` and, as a test, in the year before it.

    Each year's model learns only from labelled rows of the years before.  The year
    before covers entities with a report and also says how many were audited.
    ``fields`` gives each ``entity_id`` its ``emtak``; null is a group.
    """
    features = materialised(features)
    known = features.where("label is not null")
    years = []
    for target, covered in ((year - 1, known), (year, features)):
        model = fit_audit_model(known.where(F.col("year") < target))
        years.append(score(model, covered.where(F.col("year") == target)))
    scores = years[0].unionByName(years[1]).join(fields.select("entity_id", "emtak"), "entity_id", "left")
    return scores.groupBy("year", "emtak").agg(
        F.count("*").alias("entities"),
        F.sum("score").alias("expected_audits"),
        F.when(F.col("year") < year, F.count_if("label")).alias("audits"),
    )
