"""End-to-end tests of the corpus pipeline stages on sample documents and edge-case rows."""

import random

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from gradetrail.llm.queries import read_corpus_table
from gradetrail.sources.scratch import materialize
from tests.llm.corpus import documents, apply_random_edits, generate_sentence
from tests.support import tuples

# Synthetic card number for testing.
CARD_NUMBER = "4111111111111111"


@pytest.fixture(scope="module")
def outputs(spark, sample_dir):
    rng = random.Random(0)
    original = f"{generate_sentence(rng, 300)} Pay with {CARD_NUMBER} now."
    injected_rows = [
        (-9, original, "new"),
        (-9, original, "new"),
        (-8, apply_random_edits(rng, original, 1), "new"),
    ]
    injected_rows += [
        (-7, "BUY!! " * 90, "new"),
        (-6, None, None),
        (-5, ""),
        (None, generate_sentence(rng, 99)),
    ]
    docs = read_corpus_table(spark, sample_dir, "documents")
    tables = {
        "input": docs.unionByName(
            documents(spark, injected_rows), allowMissingColumns=True
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        tables[name] = materialize(stage(spark, list(tables.values())[-1], sample_dir))
    return tables


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(
        df.dtypes == outputs["input"].dtypes for df in list(outputs.values())[:-1]
    )


def test_each_stage_applies_its_transformation(outputs):
    injected = {name: df.filter("doc_id < 0") for name, df in outputs.items()}
    assert tuples(injected["quality"], "doc_id") == {(-9,): 2, (-8,): 1}
    assert tuples(injected["near_duplicates"], "doc_id") == {(-9,): 1}
    assert tuples(injected["personal_data"], col("text").contains(CARD_NUMBER)) == {
        (False,): 1
    }
    assert outputs["personal_data"].count() == outputs["near_duplicates"].count()
    assert tuples(injected["mixing"], "doc_id") == {(-9,): 3}
    assert tuples(outputs["encoding"], "doc_id") == tuples(outputs["mixing"], "doc_id")


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        empty_df = read_corpus_table(spark, sample_dir, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "ids", "n_tokens"] and result.isEmpty()
