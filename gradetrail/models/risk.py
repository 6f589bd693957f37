"""Predict the probability that a school's next inspection results in grade 3 or 4."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, date_add, expr, lit

from gradetrail.models.training import (
    LABEL,
    WEIGHT,
    to_weighted_patterns,
    add_smoothing_rows,
)
from gradetrail.plans.stages import Stages
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Store

TRAIN_BEFORE = date(2017, 9, 1)

# All features are categorical and known as of the inspection date.
FEATURES = (
    "grade",
    "previous_grade",
    "weak_lately",
    "phase_of_education",
    "region_name",
)
_RECENT_WINDOW = 3


def build_examples(
    sequence: DataFrame, register: DataFrame, train_before: date
) -> DataFrame:
    """Build each inspection's features and label, flagging pre-cutoff outcomes for training."""
    lookback_window = (
        Window.partitionBy("urn").orderBy("seq_no").rowsBetween(-_RECENT_WINDOW, -1)
    )
    outcome_date = date_add("inspection_date", "days_to_next")
    return (
        sequence.join(
            register.select("urn", "phase_of_education", "region_name"), "urn", "left"
        )
        .withColumns(
            {
                "weak_lately": count_if(col("grade") >= 3).over(lookback_window),
                "weak_next": col("next_grade") >= 3,
                "is_training": (outcome_date < train_before).eqNullSafe(True),
            }
        )
        .select("urn", "seq_no", "weak_next", "is_training", *FEATURES)
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression with feature hashing, so a new region needs no code change."""
    labelled = train_df.select(*FEATURES, col("weak_next").cast("int").alias(LABEL))
    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
        numFeatures=4096,
    )
    regression = LogisticRegression(
        labelCol=LABEL, weightCol=WEIGHT, regParam=0.01, tol=1e-4
    )
    patterns = to_weighted_patterns(add_smoothing_rows(labelled, 2))
    return Pipeline(stages=[hasher, regression]).fit(patterns)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each row's key, label and predicted `risk`."""
    risk = vector_to_array(col("probability"))[1]
    return model.transform(examples).select(
        "urn", "seq_no", "weak_next", risk.alias("risk")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics for the labelled rows: ROC AUC, mean risk and observed positive rate.

    AUC is summed over the distinct risk scores, of which there is at most one per feature pattern.
    """
    lower_risk_window = Window.orderBy("risk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        predictions.filter("weak_next IS NOT NULL")
        .groupBy("risk")
        .agg(
            expr("count_if(weak_next) AS weak"),
            expr("count_if(NOT weak_next) AS sound"),
        )
        .withColumn(
            "outranked", coalesce(F.sum("sound").over(lower_risk_window), lit(0))
        )
        .selectExpr(
            "coalesce(sum(weak + sound), 0) AS labelled_rows",
            "try_divide(sum(weak * (outranked + sound / 2)), 1D * sum(weak) * sum(sound)) AS auc",
            "sum(risk * (weak + sound)) / sum(weak + sound) AS mean_risk",
            "sum(weak) / sum(weak + sound) AS weak_share",
        )
    )


def next_grade_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train on outcomes before `train_before` and score the next-grade risk of other inspections.

    The model is saved and then reloaded for scoring. Its metrics on the held-out rows are written
    together with the model path.
    """
    stages = Stages(spark, input_dir)
    examples = materialize(
        build_examples(stages.sequence, stages.register, train_before)
    )
    with Store(spark, output_dir).commit() as txn:
        model_path = f"{txn.root}/{txn.new_folder('risk_model')}"
        fit(examples.filter("is_training")).save(model_path)
        predictions = score(
            PipelineModel.load(model_path), examples.filter("NOT is_training")
        )
        risks = txn.write("next_grade_risk", predictions)
        txn.write(
            "risk_quality", quality(risks).withColumn("model_path", lit(model_path))
        )
    return risks
