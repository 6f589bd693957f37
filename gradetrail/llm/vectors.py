"""Shared helpers for vector operators: validation, sampling and bounded-size tiling."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall, greatest, xxhash64

from gradetrail.functions.logic import is_true
from gradetrail.llm.steps import materialize_with_conf
from gradetrail.operators.joins import salted_lookup
from gradetrail.operators.ranking import first_per_group
from gradetrail.sources.scratch import materialize

NO_CLIQUE = -1


def is_finite(col_name: str = "embedding", below: float = float("inf")) -> Column:
    """Check that a vector is non-null and each component is a number of magnitude under `below`."""
    return is_true(
        forall(col_name, lambda component: F.abs(component.cast("double")) < below)
    )


def is_usable(col_name: str = "embedding") -> Column:
    """Check that a vector can be normalised: it is non-null, non-zero and finite."""
    return is_finite(col_name) & exists(col_name, lambda component: component != 0)


def deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one (vec_id, embedding) row per non-null id, keeping the vector that sorts first."""
    df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").dropna(
        subset="vec_id"
    )
    return materialize_with_conf(first_per_group(df, ["vec_id"], ["embedding"]))


def get_matrix_shape(embeddings: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum vector dimension."""
    return tuple(
        embeddings.selectExpr("count(*)", "coalesce(max(size(embedding)), 0)").first()
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert finite vectors to rows of a float64 matrix, zero-padding shorter ones."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width))
    mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix


def quantise(
    vectors: pa.Array | pa.ChunkedArray, width: int, scale: float
) -> np.ndarray:
    """Quantise vectors to rows of an integer matrix using floor(scale * component)."""
    return np.floor(scale * to_matrix(vectors, width)).astype(np.int64)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def draw(df: DataFrame, sample_size: int) -> pa.Table:
    """Sample up to `sample_size` rows by content hash, so the result is deterministic."""
    return df.orderBy(xxhash64(*df.columns)).limit(sample_size).toArrow()


def in_tiles(
    index_df: DataFrame,
    query_df: DataFrame,
    block_rows: tuple[int, int],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare` to tiles that cover each (index row, query row) pair in a `cell` once.

    Rows must have `node` and `clique` columns. If a cell exceeds `block_rows` on the index
    ("resident") or query ("visitor") side, both sides are split into blocks of about that size, and
    each pair of blocks forms a tile, a task's unit of work. Blocks from the same clique (other than
    NO_CLIQUE) are known to match and are not paired. Either side of a tile may be empty.
    """
    sides = {"resident": index_df, "visitor": query_df}
    limits = dict(zip(sides, block_rows, strict=True))
    block_counts = materialize(
        index_df.selectExpr("cell", "clique", "1 AS resident", "0 AS visitor")
        .union(query_df.selectExpr("cell", "clique", "0", "1"))
        .groupBy("cell", "clique")
        .agg(*((F.sum(side) / limit).alias(side) for side, limit in limits.items()))
    )
    cell_loads = block_counts.groupBy("cell").agg(
        greatest(*map(F.sum, sides)).alias("load")
    )
    oversized_cells = block_counts.join(
        cell_loads.filter("load > 1"), "cell", "left_semi"
    )

    def plan_blocks(side: str) -> DataFrame:
        return oversized_cells.filter(f"{side} > 0").selectExpr(
            "cell", f"clique AS {side}_clique", f"ceil({side}) AS {side}_blocks"
        )

    tile_plan = materialize(
        plan_blocks("resident").join(plan_blocks("visitor"), "cell", "full")
    )

    def assign_tiles(side: str, other: str) -> DataFrame:
        df = sides[side].selectExpr(
            "cell", "node", f"clique {side}_clique", f"struct(*) {side}"
        )
        return (
            salted_lookup(df, tile_plan, ["cell", f"{side}_clique"], spread_by=["node"])
            .filter(
                f"{side}_clique = {NO_CLIQUE} OR NOT {side}_clique <=> {other}_clique"
            )
            .selectExpr(
                side,
                "cell",
                f"if({side}_blocks IS NULL, NULL, array(resident_clique, visitor_clique)) cliques",
                f"pmod(xxhash64(node), {side}_blocks) AS {side}_block",
                f"explode_outer(sequence(0, {other}_blocks - 1)) AS {other}_block",
            )
        )

    def compare_sides(tile: pa.Table) -> pa.Table:
        columns = (
            tile[side].combine_chunks().drop_null() for side in ("resident", "visitor")
        )
        return compare(*map(pa.Table.from_struct_array, columns))

    return (
        assign_tiles("resident", "visitor")
        .unionByName(assign_tiles("visitor", "resident"), allowMissingColumns=True)
        .groupBy("cell", "cliques", "resident_block", "visitor_block")
        .applyInArrow(compare_sides, schema)
    )
