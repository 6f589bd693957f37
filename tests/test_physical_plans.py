"""Check that physical plans scale, with broadcast joins disabled to simulate large inputs."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id, xxhash64

from gradetrail.jobs.audit.cells import count_cell_states
from gradetrail.jobs.audit.publications import frequent_urns
from gradetrail.operators import graphs
from gradetrail.operators.asof import as_of_join
from gradetrail.operators.joins import (
    PACKED_BYTES_SETTING,
    lookup_join,
    salted_lookup,
    estimate_size_in_bytes,
)
from gradetrail.plans import extracts, history, links
from gradetrail.plans.stages import Stages
from gradetrail.plans.tabs import TabIndex
from gradetrail.sources.scratch import materialize
from tests.support import get_executed_plan, settings, tuples

# Scale down the size thresholds that affect Spark's plan to suit the small test tables.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def stages(spark, awkward_dir):
    with settings(spark, LARGE_INPUT_CONF):
        yield Stages(spark, awkward_dir)


@pytest.fixture
def many(spark):
    """Return `selectExpr` for a DataFrame with `id` and a skewed `key` (1 in nearly all rows)."""
    ids_df = spark.range(300_000, numPartitions=16)
    return ids_df.selectExpr("id", "if(id < 99, id, 1) AS key").selectExpr


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition, with AQE disabled."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        tagged_df = df.select(
            spark_partition_id().alias("task"), F.hash("*").alias("content")
        )
        counts_df = tagged_df.groupBy("task").agg(
            count("*").alias("size"), F.max("content")
        )
        sizes = [row.size for row in counts_df.collect()]
    return max(sizes) / sum(sizes)


def get_shuffled_columns(df):
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    return set(
        re.findall(r"(\w+)#", "".join(re.findall(r"\) Exchange\nInput.*", plan)))
    )


@pytest.mark.parametrize(
    "row_no", ["id", "key"], ids=["different rows", "copies of one row"]
)
def test_skewed_sheet_id_is_spread_across_partitions(stages, many, row_no):
    indexes_df = stages.cell_indexes
    sheet_id_expr = f"key + {indexes_df.first().sheet_id - 1} AS sheet_id"
    df = many(sheet_id_expr, f"{row_no} AS row_no", "key AS urn", "array('x') AS cells")
    assert (
        get_max_partition_share(
            extracts.align_monthly(df, TabIndex(indexes_df), ["inspection_id"])
        )
        < 0.4
    )


def test_duplicates_from_single_file_are_spread_across_partitions(stages, many):
    duplicates_df = materialize(many("key").coalesce(1))
    joined_df = salted_lookup(
        duplicates_df, materialize(many("id AS key", "-id AS value")), ["key"]
    )
    assert joined_df.columns == ["key", "value"]
    assert joined_df.filter("value = -key").count() == duplicates_df.count()
    assert get_max_partition_share(joined_df) < 0.4


def test_skewed_inspection_id_is_spread_across_partitions(stages, many):
    inspections_df = many(
        "id AS urn", "string(key) AS inspection_id", "id AS source_order"
    )
    assert (
        get_max_partition_share(
            history.attribute_inspections(inspections_df, stages.register)
        )
        < 0.4
    )


def test_school_with_many_links_is_spread_across_partitions(stages, many):
    split_df = many(
        "id AS line_no", "key AS urn", "id AS link_urn", "'Successor' AS link_type"
    )
    assert get_max_partition_share(links.resolve_candidates(split_df)) < 0.4
    merger_df = many("id AS urn", "key AS link_urn")
    assert (
        get_max_partition_share(links.enrich_candidates(merger_df, stages.register))
        < 0.4
    )


def test_as_of_join_spreads_skewed_key_and_date_across_partitions(stages, many):
    date_expr = "date_add(DATE '2020-01-01', int(key))"
    df = many("id", "key", f"{date_expr} AS day")
    states_df = many("key", f"{date_expr} AS since").distinct()
    assert (
        get_max_partition_share(as_of_join(df, states_df, "key", "day", "since")) < 0.4
    )


def test_aqe_skew_join_applies_to_lookup_between_aggregations(stages, many):
    df = many("id", "key")
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(expr("sum(id / count)"))
    )


@pytest.mark.parametrize(
    "spoke", ["id + 100", "-id - 1"], ids=["least node", "greatest node"]
)
def test_connected_components_avoids_hub_skew_in_every_join(stages, many, spoke):
    partition_shares = []

    def spy_salted_lookup(*args, **kwargs):
        joined_df = salted_lookup(*args, **kwargs)
        if joined_df.count() > 100_000:
            partition_shares.append(get_max_partition_share(joined_df))
        return joined_df

    with patch.object(graphs, "salted_lookup", spy_salted_lookup):
        components_df = graphs.connected_components(
            many(f"{spoke} AS source", "key AS target")
        )
    assert components_df.count() == 300_000
    assert partition_shares and max(partition_shares) < 0.4


def test_version_selection_applies_window_group_limit_before_both_shuffles(
    spark, awkward_dir
):
    plan = get_executed_plan(Stages(spark, awkward_dir).choose_inspections())
    assert plan.count("Exchange hashpartitioning") == 2
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan
            )
        )
        == 2
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*cells", plan)) == 1


def test_cells_are_scanned_once_without_shuffle_when_tabs_exceed_broadcast_limit(
    spark, awkward_dir
):
    def build_results(stages):
        typed_df = stages.monthly(["inspection_id"])
        return [
            typed_df.select("urn", "inspection_id", "period_end", "source_order"),
            stages.choose_inspections(),
            count_cell_states(stages.table("monthly_rows"), stages.cell_indexes),
        ]

    small_stages = Stages(spark, awkward_dir)
    extra_df = small_stages.cell_indexes.withColumn(
        "copy", expr("explode(sequence(1, 1000))")
    ).withColumns(
        {
            "sheet_id": xxhash64("sheet_id", "copy"),
            "file_name": expr("md5(sheet_id || copy)"),
        }
    )
    tabs_df = materialize(small_stages.cell_indexes.union(extra_df.drop("copy")))
    expected = list(map(tuples, build_results(small_stages)))

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                estimate_size_in_bytes(tabs_df) // 40
            )
        },
    ):
        large_stages = Stages(spark, awkward_dir, given={"cell_indexes": tabs_df})
        actual = build_results(large_stages)
        assert list(map(tuples, actual)) == expected
        aligned_df = extracts.align_by_codes(
            large_stages.table("monthly_rows"), large_stages.tab_index, ["category"]
        )
        plan = get_executed_plan(aligned_df)
        assert len(re.findall(r"FileScan parquet \[[^\]]*cells", plan)) == 1
        assert "row_no" not in get_shuffled_columns(aligned_df)
        assert get_shuffled_columns(actual[0]) & {"row_no", "cells"} == {"row_no"}
        with settings(spark, {PACKED_BYTES_SETTING: "100000"}):
            assert not TabIndex(tabs_df).is_coded


def test_history_and_sequence_share_one_shuffle_by_school(stages):
    plan = get_executed_plan(stages.sequence)
    downstream_plan = plan.partition("REPARTITION_BY_COL")[0]
    assert downstream_plan.count("Window [") >= 3
    assert downstream_plan.count("Exchange") == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_counting_rows_prunes_cells_column(spark, awkward_dir):
    assert "cells" not in get_executed_plan(frequent_urns(spark, awkward_dir))
