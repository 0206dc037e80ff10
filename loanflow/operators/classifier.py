"""A fraud-check classifier trained with Spark ML on application and profile features.

Label: 1 for a FLAG or FAIL fraud check, 0 for PASS or REVIEW; other rows are
unlabeled. Events whose id ends in hex digit 0-3 are held out for testing.
Training and scoring are distributed pipeline stages; the fitted pipeline is
saved so scoring can run apart from training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.operators.fraud import one_row_per_event

NUMERIC = [
    "identity_verification_score",
    "application_completion_time",
    "risk_assessment_score",
    "requested_amount",
    "number_of_attempts",
    "session_duration",
    "previous_applications_count",
    "application_score",
    "debt_to_income_ratio_after_loan",
    "credit_score",
    "debt_to_income_ratio",
    "churn_risk_score",
]
CATEGORICAL = ["application_channel", "loan_purpose", "device_type", "automated_decision"]
HELD_OUT_LAST_DIGITS = ["0", "1", "2", "3"]


@dataclass
class FraudModelResult:
    scores: DataFrame
    test_auc: float
    model_path: str


def labeled_features(applications: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per event with its label, split flag and raw features (profile may be missing)."""
    events = one_row_per_event(applications)
    prof = profiles.select(
        F.col("customer_id").alias("__pid"),
        F.col("financial_profile.credit_score").alias("credit_score"),
        F.col("financial_profile.debt_to_income_ratio").alias("debt_to_income_ratio"),
        "churn_risk_score",
    )
    joined = events.join(prof, events["customer_id"] == prof["__pid"], "left")
    label = (
        F.when(F.col("fraud_check_result").isin("FLAG", "FAIL"), F.lit(1.0))
        .when(F.col("fraud_check_result").isin("PASS", "REVIEW"), F.lit(0.0))
    )
    cols = [F.col("event_id"), label.alias("label"),
            F.lower(F.substring("event_id", -1, 1)).isin(*HELD_OUT_LAST_DIGITS).alias("is_test")]
    for c in NUMERIC:
        v = F.col(c).cast("double")
        cols.append(F.coalesce(v, F.lit(0.0)).alias(c))
        cols.append(v.isNull().cast("double").alias(f"{c}_missing"))
    for c in CATEGORICAL:
        cols.append(F.coalesce(F.trim(F.upper(F.col(c))), F.lit("NONE")).alias(c))
    return joined.select(*cols).where(F.col("label").isNotNull())


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    numeric = NUMERIC + [f"{c}_missing" for c in NUMERIC]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in CATEGORICAL], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, lr])


def train_and_score(applications: DataFrame, profiles: DataFrame, model_path: str) -> FraudModelResult:
    """Fit on the training events, save the model, score the held-out events and measure AUC."""
    data = labeled_features(applications, profiles)
    train = data.where(~F.col("is_test"))
    test = data.where(F.col("is_test"))
    model = _pipeline().fit(train)
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    scores = scored.select("event_id", vector_to_array("probability")[1].alias("fraud_probability"))
    return FraudModelResult(scores=scores, test_auc=auc, model_path=model_path)
