"""Corpus pipeline: quality filtering, deduplication, pseudonymisation, mixing and tokenisation.

Each stage takes the session, the previous stage's output and the input directory.
All but the last preserve the input columns, including extra columns with any name.
Every stage processes full texts of any length and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gradetrail.llm import queries
from gradetrail.llm.bpe import encode_documents
from gradetrail.llm.mixing import mix
from gradetrail.llm.pseudonyms import pseudonymise
from gradetrail.llm.quality import filter_by_quality
from gradetrail.llm.steps import materialize_with_conf
from gradetrail.llm.token_groups import drop_near_duplicates
from gradetrail.sources.scratch import tidy


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    Duplicate rows get the same prediction, so they are all kept or all dropped.
    """
    return filter_by_quality(docs, queries.train_quality_model(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Null and blank texts are never near duplicates. Ties on id and text are broken by the
    remaining columns.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise personal data in every text, keeping all rows. Recompute n_chars if present.

    Null texts stay null, and duplicate rows get the same pseudonyms.
    """
    masked = pseudonymise(docs, queries.get_pseudonym_key(spark))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including null, has its target share of words.

    Null texts count as zero words. Duplicate rows count separately and are sampled equally often.
    """
    return mix(docs, queries.SOURCE_WEIGHTS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, ids and n_tokens for every row, including duplicates. Null text has no ids."""
    return encode_documents(docs, queries.TOKENIZER_FILE)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode_tokens),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_conf(stage(spark, docs, sf_dir))
    return docs
