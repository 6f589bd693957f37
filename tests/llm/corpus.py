"""Shared test helpers: small synthetic corpora and brute-force connected components."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit

# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = (
    "count size draw row key node score copies start content digest block _salt".split()
)
CONFLICTING_COLUMN_NAMES += "segment position entry salt cell".split()

NON_FINITE_VECTORS = [None, [1.0, None], [1.0, float("nan")], [float("-inf"), 1.0]]

_SYLLABLES = "an ber cion de ér fo gu hi jo ka lu me ñi os pra qu ri st tü ve".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_sentence(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count)).capitalize() + "."


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    parts = text.split(" ")
    for word in words(rng, num_edits):
        parts[rng.randrange(len(parts))] = word
    return " ".join(parts)


def table(spark, schema, rows):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    schema = pa.schema(schema)
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return table(
        spark, {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}, rows
    )


def embeddings(spark, rows):
    return table(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}, rows
    )


def find_connected_components(ids, edges):
    """Return (degree, minimum id in component or None) per row, given edges between row indices."""
    components = {row: {row} for row in range(len(ids))}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    degrees = Counter(row for edge in edges for row in edge)
    return [
        (
            degrees[row],
            min((ids[m] for m in members if ids[m] is not None), default=None),
        )
        for row, members in components.items()
    ]
