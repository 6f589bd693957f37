"""Test the corpus queries on a directory of tables against reference implementations."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gradetrail.llm import queries
from tests.llm import (
    plain_pseudonyms,
    test_bit_slices,
    test_repeated_spans,
    test_token_groups,
)
from tests.llm.corpus import NON_FINITE_VECTORS, find_connected_components
from tests.llm.test_bpe import definition, encode_with_reference
from tests.llm.test_product_codes import run_reference_lloyd
from tests.llm.test_vectors import brute_force_similar_pairs
from tests.support import read_rows, settings, tuples

TABLES = ("documents", "labels", "embeddings", "conversations")

# Synthetic key and PII, for tests only.
KEY = "made-up key"
PII_TEXT = "Write to jo@example.com in 2024 4111 1111 1111 1111 now"


def write_corpus(folder, like, **tables):
    for name in TABLES:
        schema = pq.read_schema(f"{like}/{name}.parquet")
        rows = tables[name] if name in tables else read_rows(like, name)
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


@pytest.fixture(scope="module")
def vector_rows(sample_dir):
    """Return the sample vectors plus unlabelled near-duplicates, with IDs renumbered from 0."""
    rows = read_rows(sample_dir, "embeddings")
    rows += [
        {"embedding": [*row["embedding"][:-1], 0.0], "label": None} for row in rows[:30]
    ]
    return [row | {"vec_id": vec_id} for vec_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def vectors(vector_rows):
    return np.array([row["embedding"] for row in vector_rows])


@pytest.fixture(scope="module")
def folder(tmp_path_factory, sample_dir, vector_rows):
    """Write the sample corpus with `vector_rows`, invalid vectors and a null-text document."""
    invalid_rows = [
        {"vec_id": 1000 * n, "embedding": v}
        for n, v in enumerate(NON_FINITE_VECTORS, start=1)
    ]
    documents = [*read_rows(sample_dir, "documents"), {"doc_id": -1}]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        corpus_dir,
        sample_dir,
        embeddings=vector_rows + invalid_rows,
        documents=documents,
    )


@pytest.fixture(scope="module")
def texts(folder):
    return dict(
        sorted((row["doc_id"], row["text"]) for row in read_rows(folder, "documents"))
    )


def test_held_out_labels_do_not_affect_scores(spark, folder, tmp_path):
    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2

    labels = read_rows(folder, "labels")
    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row)} for row in labels
    ]
    scores = queries.document_quality(spark, folder).collect()
    rescored_df = queries.document_quality(
        spark, write_corpus(tmp_path, folder, labels=flipped_labels)
    )
    assert sorted(scores) == sorted(rescored_df.collect()) and flipped_labels != labels
    assert all(
        r.held_out == is_held_out(r) and r.predicted == (r.score >= 0.7) for r in scores
    )


def test_embedding_duplicates(spark, folder, vectors):
    components = enumerate(
        find_connected_components(
            range(len(vectors)), brute_force_similar_pairs(vectors)
        )
    )
    expected = [
        (n, n_links, component_id, n == component_id)
        for n, (n_links, component_id) in components
    ]
    singletons = [
        (1000 * n, 0, 1000 * n, True) for n in range(1, len(NON_FINITE_VECTORS) + 1)
    ]
    result_df = queries.embedding_duplicates(spark, folder)
    assert tuples(result_df, "vec_id", "n_links", "component_id", "kept") == Counter(
        expected + singletons
    )


def test_embedding_neighbours(spark, folder, vectors):
    scores = vectors @ vectors.T
    query_ids = range(0, len(vectors), 20)
    np.fill_diagonal(scores, -np.inf)
    results = queries.embedding_neighbours(spark, folder).collect()
    assert {(r.query_id, r.rank) for r in results} == {
        (q, n + 1) for q in query_ids for n in range(20)
    }
    assert [r.score for r in results] == pytest.approx(
        [scores[r.query_id, r.vec_id] for r in results]
    )
    assert (
        np.mean([r.vec_id in np.argsort(-scores[r.query_id])[:20] for r in results])
        >= 0.9
    )


def test_embedding_top_scores(spark, folder, vectors):
    expected = test_bit_slices.brute_force_top_k(
        dict(enumerate(vectors)), range(0, len(vectors), 50)
    )
    result_df = queries.embedding_top_scores(spark, folder)
    assert tuples(result_df, "query_id", "rank", "vec_id", "score") == Counter(expected)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


def test_whitened_embeddings(spark, folder, vectors):
    quantized = np.floor(1024 * vectors).astype(np.int64) + 100_000
    count = len(vectors)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(quantized.T, bias=True))
    expected = (quantized - quantized.mean(axis=0)) @ (
        eigenvectors / np.sqrt(eigenvalues)
    )[:, :-9:-1]
    deviations = ((count * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)

    result = (
        queries.whitened_embeddings(spark, folder)
        .orderBy("vec_id", "component")
        .toArrow()
    )

    columns = {
        name: result[name].to_numpy().reshape(count, 8) for name in result.column_names
    }
    signs = np.sign(columns["whitened"][0] * expected[0])
    assert columns["whitened"] == pytest.approx(expected * signs, abs=1e-10)
    assert np.allclose(
        columns["explained"],
        eigenvalues[:-9:-1] / eigenvalues.sum(),
        rtol=1e-12,
        atol=0,
    )
    assert (columns["deviation"].T == deviations).all() and (
        columns["n"] == count
    ).all()
    assert (columns["component"] == np.arange(1, 9)).all() and columns[
        "identity_error"
    ].max() < 1e-12


def test_embedding_codes(spark, folder, vectors, vector_rows):
    codebooks, codes, errors, _ = run_reference_lloyd(vectors)
    labels = [row["label"] for row in vector_rows]
    error_by_label = Counter()
    for label, error in zip(labels, errors, strict=True):
        error_by_label[label] += error
    codebooks_digest = digest(",".join(map(str, codebooks.ravel().tolist())))
    columns = ("vec_id", "code", "error", "label_error", "codebooks_sha256")
    assert tuples(queries.embedding_codes(spark, folder), *columns) == Counter(
        (n, code.hex(), errors[n], error_by_label[labels[n]], codebooks_digest)
        for n, code in enumerate(codes)
    )


def test_vector_queries_return_no_rows_for_empty_input(spark, folder, tmp_path):
    empty_corpus_dir = write_corpus(tmp_path, folder, **dict.fromkeys(TABLES, []))
    for query in (
        queries.embedding_top_scores,
        queries.whitened_embeddings,
        queries.embedding_codes,
    ):
        assert query(spark, empty_corpus_dir).isEmpty()


def test_source_mix(spark, folder, texts):
    sizes = {
        doc_id: len((text or "").encode().split()) for doc_id, text in texts.items()
    }
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, folder).collect():
        assert row["size"] == sizes[row.doc_id] and row.taken in [
            n * row["size"] for n in range(4)
        ]
        rows_by_source[row.source].append(row)

    shares = []
    for index, source in enumerate(
        sorted(rows_by_source, key=lambda name: (name is None, name))
    ):
        rows, first_row = rows_by_source[source], rows_by_source[source][0]
        assert first_row.source_size == sum(row["size"] for row in rows)
        assert abs(sum(row.taken for row in rows) - first_row.target) <= max(
            r["size"] for r in rows
        )
        if first_row.target < 3 * first_row.source_size:
            shares.append(first_row.target / (5, 2, 1)[index % 3])
    assert shares == pytest.approx(shares[:1] * len(shares))
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        sum(sizes.values())
    )


def test_token_digests(spark, folder, texts):
    tokenizer = Tokenizer.from_str(definition(queries.TOKENIZER_FILE))
    expected = Counter()
    for doc_id, text in texts.items():
        ids = np.frombuffer(encode_with_reference(tokenizer, text or ""), "<u4")
        expected[
            doc_id, len(ids), digest(ids), digest(tokenizer.decode(ids.tolist(), False))
        ] += 1
    result_df = queries.token_digests(spark, folder)
    assert (
        tuples(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_similar_documents(spark, folder, texts, tmp_path):
    similar_docs = sorted(texts.items(), key=lambda row: row[1] or "")[:400]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in similar_docs]
    result_df = queries.similar_documents(
        spark, write_corpus(tmp_path, folder, documents=rows)
    )
    columns = ("doc_id", "n_shingles", "component_id", "n_links")
    assert tuples(result_df, *columns) == test_token_groups.brute_force_groups(
        similar_docs, 5, 80
    )
    assert not result_df.filter("n_links > 0").isEmpty()


def test_token_file_counts(spark, tmp_path):
    (tmp_path / "tokens").mkdir()
    separator = queries.END_OF_DOCUMENT
    np.array([7, 8, separator, separator, 9, separator], "<u2").tofile(
        tmp_path / "tokens" / "part.bin"
    )
    result_df = queries.token_file_counts(spark, str(tmp_path))
    assert set(tuples(result_df, "doc_no", "n_tokens")) == {(0, 2), (1, 0), (2, 1)}


def test_chat_digests(spark, folder):
    conversations = defaultdict(list)
    expected = Counter()
    for row in sorted(read_rows(folder, "conversations"), key=lambda row: row["turn"]):
        conversations[row["conv_id"]].append((row["role"], row["text"] or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected[
            conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text)
        ] += 1
    columns = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    assert tuples(queries.chat_digests(spark, folder), *columns) == expected


def test_repeated_passages(spark, folder, texts):
    reference = zip(
        texts,
        test_repeated_spans.brute_force_repeated_spans(texts.values(), 100),
        strict=True,
    )
    columns = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert tuples(queries.repeated_passages(spark, folder), *columns) == Counter(
        (doc_id, size, size - len(kept_bytes), len(spans), digest(kept_bytes))
        for doc_id, (_, size, spans, kept_bytes) in reference
    )


def test_pseudonymised_documents(spark, folder, tmp_path):
    rows = [{"doc_id": 1, "text": PII_TEXT}, {"doc_id": 2}]
    corpus_dir = write_corpus(tmp_path, folder, documents=rows)
    with settings(spark, {queries.KEY_SETTING: KEY}):
        result_df = queries.pseudonymised_documents(spark, corpus_dir)
    masked_text = plain_pseudonyms.mask(PII_TEXT, KEY)
    assert set(tuples(result_df)) == {
        (1, masked_text, 2, "card,email"),
        (2, None, 0, ""),
    }


def test_pipeline_matches_stage_by_stage_reference(spark, folder, texts, tmp_path):
    # With a single source, the mix samples each document once. The only PII is injected below.
    pii_free_texts = {
        key: re.sub(r"[\d@]", "", text or "") for key, text in list(texts.items())[:400]
    }
    high_quality_ids = [
        row["doc_id"] for row in read_rows(folder, "labels") if row["quality"] == 1
    ]
    long_text = "\n".join(
        pii_free_texts[key] for key in high_quality_ids if key in pii_free_texts
    )
    injected_texts = {-3: f"{long_text} {PII_TEXT}", -2: long_text}
    rows = [
        {"doc_id": key, "text": text}
        for key, text in (pii_free_texts | injected_texts).items()
    ]
    corpus_dir = write_corpus(tmp_path, folder, documents=rows)

    with settings(spark, {queries.KEY_SETTING: KEY}):
        result_df = corpus_pipeline.run(spark, corpus_dir)

    passing_ids = tuples(
        queries.document_quality(spark, corpus_dir).filter("predicted = 1"), "doc_id"
    )
    components = test_token_groups.brute_force_groups(
        [(k, (pii_free_texts | injected_texts)[k]) for (k,) in passing_ids], 5, 80
    )
    deduplicated_ids = [
        doc_id for doc_id, _, component_id, _ in components if doc_id == component_id
    ]
    masked_texts = pii_free_texts | {
        -3: f"{long_text} {plain_pseudonyms.mask(PII_TEXT, KEY)}"
    }
    tokenizer = Tokenizer.from_str(definition(queries.TOKENIZER_FILE))
    assert -3 in deduplicated_ids and len(long_text) > 100_000
    assert tuples(result_df, "doc_id", "ids") == Counter(
        (doc_id, encode_with_reference(tokenizer, masked_texts[doc_id]))
        for doc_id in deduplicated_ids
    )
