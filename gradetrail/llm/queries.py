"""Queries that run the corpus operators with default settings on tables in an input directory."""

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    floor,
    lit,
    lower,
    posexplode,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from gradetrail.llm import bit_slices, product_codes, quality, whitening
from gradetrail.llm.bpe import encode_documents
from gradetrail.llm.chat import expand_replies, summarise_round_trip
from gradetrail.llm.mixing import allocate_copies
from gradetrail.llm.multi_index import near_duplicate_vectors
from gradetrail.llm.projection_forest import nearest_neighbours
from gradetrail.llm.pseudonyms import pseudonymise_text
from gradetrail.llm.repeated_spans import remove_repeated_spans
from gradetrail.llm.steps import materialize_with_conf
from gradetrail.llm.token_files import count_tokens, list_token_files
from gradetrail.llm.token_groups import jaccard_join
from gradetrail.llm.vectors import is_finite
from gradetrail.operators.joins import salted_lookup
from gradetrail.sources.tables import table_path

_log = logging.getLogger(__name__)

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 50256
QUERY_STRIDE = 20
EXACT_QUERY_STRIDE = 50

# Embeddings are whitened in fixed point, as floor(scale * component) + offset.
FIXED_POINT_SCALE = 1024
FIXED_POINT_OFFSET = 100_000

KEY_SETTING = "spark.gradetrail.pseudonym.secret"
_TRIAL_KEY = "a public key, for trials only"


def read_corpus_table(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read documents, labels, embeddings or conversations, including any extra columns."""
    return spark.read.parquet(table_path(input_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out as the classifier's test set."""
    return coalesce(expr("crc32(string(doc_id)) % 4 = 2"), lit(False))


def train_quality_model(documents: DataFrame, input_dir: str) -> quality.QualityModel:
    """Train the classifier on the labels in `input_dir`, excluding the held-out set."""
    labels = read_corpus_table(documents.sparkSession, input_dir, "labels")
    return quality.fit_quality_model(documents, labels.filter(~is_held_out()))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's secret key, falling back to an insecure, publicly known default."""
    if key := spark.conf.get(KEY_SETTING, None):
        return key
    _log.warning("%s is not set, so anyone can undo these pseudonyms", KEY_SETTING)
    return _TRIAL_KEY


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the quality of every document and flag those held out from training."""
    documents = read_corpus_table(spark, input_dir, "documents")
    scored = quality.classify(documents, train_quality_model(documents, input_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and keep the first of each group."""
    return near_duplicate_vectors(read_corpus_table(spark, input_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's word allocation in a source-weighted mix the size of the corpus."""
    return allocate_copies(
        read_corpus_table(spark, input_dir, "documents"), SOURCE_WEIGHTS
    ).drop("budget")


def token_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of both forms."""
    documents = read_corpus_table(spark, input_dir, "documents")
    return encode_documents(documents, TOKENIZER_FILE, with_decoded=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join(read_corpus_table(spark, input_dir, "documents"))


def token_file_counts(
    spark: SparkSession, input_dir: str, separator: int = END_OF_DOCUMENT
) -> DataFrame:
    """Count tokens per document in the flat 16-bit files of the `tokens` subdirectory."""
    return count_tokens(list_token_files(spark, f"{input_dir}/tokens"), separator)


def chat_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one training example per reply and return each conversation's round-trip digests."""
    return summarise_round_trip(
        expand_replies(read_corpus_table(spark, input_dir, "conversations"))
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return removal statistics for each document."""
    return remove_repeated_spans(
        read_corpus_table(spark, input_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def pseudonymised_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pseudonymise PII in every document, returning the text, replacement count and PII types."""
    pseudonymised = pseudonymise_text(col("text"), get_pseudonym_key(spark)).alias(
        "new"
    )
    return (
        read_corpus_table(spark, input_dir, "documents")
        .select("doc_id", pseudonymised)
        .selectExpr(
            "doc_id",
            "new.text AS text",
            "bigint(size(new.kinds)) AS n_pseudonyms",
            "array_join(sort_array(array_distinct(new.kinds)), ',') AS kinds",
        )
    )


def embedding_top_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the exact top 5 scores for every embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % EXACT_QUERY_STRIDE == 0)
    return bit_slices.top_scores(bit_slices.build_index(embeddings), queries)


def _to_fixed_point(embeddings: DataFrame) -> DataFrame:
    def quantize(component: Column) -> Column:
        return floor(FIXED_POINT_SCALE * component.cast("double")) + FIXED_POINT_OFFSET

    valid_embeddings = embeddings.filter(is_finite(below=2.0**62 / FIXED_POINT_SCALE))
    return valid_embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )


def _scaled_squared_distance(embeddings: DataFrame, count: int) -> Column:
    """Return the exact squared distance from the mean times count**2; null on bigint overflow."""
    components = embeddings.selectExpr("posexplode(embedding) AS (dimension, value)")
    dimension_totals = components.groupBy("dimension").agg(try_sum("value")).collect()
    sums = [total for _, total in sorted(dimension_totals)]

    def compute_scaled_deviation(value: Column, total: Column) -> Column:
        return try_subtract(try_multiply(coalesce(value, lit(0)), lit(count)), total)

    deviations = zip_with(
        "embedding", lit(sums).cast("array<bigint>"), compute_scaled_deviation
    )
    squares = transform(deviations, lambda x: try_multiply(x, x))
    return aggregate(squares, expr("0L"), lambda acc, x: try_add(acc, x))


def whitened_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whiten the embeddings to eight components and return one row per embedding and component.

    `explained` is the component's explained variance ratio. `identity_error` measures how far the
    recomputed covariance of the whitened rows is from the identity. `n` and `deviation` are exact.
    """
    embeddings = _to_fixed_point(read_corpus_table(spark, input_dir, "embeddings"))
    model = whitening.fit_whitening(embeddings, components=8)
    whitened = materialize_with_conf(
        embeddings.select(
            "vec_id",
            _scaled_squared_distance(embeddings, model.count).alias("deviation"),
            whitening.whitened(model).alias("embedding"),
        )
    )
    return whitened.select(
        "*", posexplode("embedding").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained)[col("place")].alias("explained"),
        lit(whitening.identity_error(whitened)).alias("identity_error"),
    )


def embedding_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Product-quantize embeddings to eight bytes, reporting per-row and total per-label error."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    codebooks = product_codes.fit_codebooks(embeddings)
    encoded = embeddings.select(
        "vec_id", "label", product_codes.encode_vector(codebooks).alias("new")
    )
    valid_codes = (
        materialize_with_conf(encoded)
        .filter("new IS NOT NULL")
        .select("vec_id", "label", "new.*")
    )
    label_errors = materialize_with_conf(
        valid_codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    )
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel()))
    return salted_lookup(
        valid_codes, label_errors, ["label"], spread_by=["vec_id"]
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )
