"""Impute an inspection's overall grade from its nine measures."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gradetrail.columns import GRADES, MEASURES
from gradetrail.functions.grades import grade_or_null
from gradetrail.models.training import (
    LABEL,
    WEIGHT,
    to_weighted_patterns,
    add_smoothing_rows,
)
from gradetrail.plans.stages import Stages
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Store


def build_examples(inspections: DataFrame) -> DataFrame:
    """Select inspections with a graded measure, flagging labelled even-year rows for training."""
    is_training = (
        "coalesce(known_grade IS NOT NULL AND year(inspection_date) % 2 = 0, false)"
    )
    return (
        inspections.withColumns({name: grade_or_null(name) for name in MEASURES})
        .withColumn("known_grade", grade_or_null("overall_effectiveness"))
        .dropna(how="all", subset=MEASURES)
        .withColumn("is_training", expr(is_training))
        .select("inspection_id", "urn", "known_grade", "is_training", *MEASURES)
    )


def _with_features(df: DataFrame) -> DataFrame:
    indicators = ", ".join(
        f"double({name} <=> {grade})" for name in MEASURES for grade in GRADES
    )
    return df.withColumn("features", array_to_vector(expr(f"array({indicators})")))


def fit(train_df: DataFrame) -> NaiveBayesModel:
    """Fit naive Bayes on the one-hot encoded measures. Missing measures contribute no evidence."""
    labelled = train_df.select(*MEASURES, (col("known_grade") - GRADES[0]).alias(LABEL))
    patterns = to_weighted_patterns(add_smoothing_rows(labelled, len(GRADES)))
    return NaiveBayes(labelCol=LABEL, weightCol=WEIGHT).fit(_with_features(patterns))


def predict(model: NaiveBayesModel, examples: DataFrame) -> DataFrame:
    """Return each inspection's known grade, if any, and the grade predicted from its measures."""
    predicted_grade = (
        (col("prediction") + GRADES[0]).cast("int").alias("predicted_grade")
    )
    predictions = model.transform(_with_features(examples))
    return predictions.select("inspection_id", "urn", "known_grade", predicted_grade)


def overall_grade_imputation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute overall grades for inspections outside the training set, and write the accuracy."""
    examples = materialize(
        build_examples(
            Stages(spark, input_dir, ("overall_effectiveness", *MEASURES)).own
        )
    )
    predictions = predict(
        fit(examples.filter("is_training")), examples.filter("NOT is_training")
    )
    with Store(spark, output_dir).commit() as txn:
        grades = txn.write("imputed_grades", predictions)
        accuracy = grades.selectExpr(
            "count(known_grade) AS held_out_rows",
            "avg(int(known_grade = predicted_grade)) AS accuracy",
        )
        txn.write("imputation_quality", accuracy)
    return grades
