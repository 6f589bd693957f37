"""Tests for reading declared inputs and for the store's consistency guarantees."""

import random
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from gradetrail.errors import ConcurrentCommitError, SchemaError
from gradetrail.jobs.ingest.loads import (
    historical_extract_load,
    link_load,
    register_load,
)
from gradetrail.sources import files
from gradetrail.sources.keyed import BUCKET_BYTES_SETTING, KeyedTable
from gradetrail.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_in_buckets,
    get_shared_root,
    tidy,
)
from gradetrail.sources.store import Store
from tests.support import (
    get_executed_plan,
    create_df,
    make_inspection,
    read_csv,
    school,
    settings,
    tuples,
    write_tables,
)

KEY_VALUE_SCHEMA = "key int, value string"


def generate_csv_edge_cases():
    """Generate strings containing characters that CSV writers and readers treat specially."""
    rng = random.Random(0)
    tokens = [*'",\n\r\\ \t#é😀a\0\N{BYTE ORDER MARK}', "\r\n", "NA"]
    return tokens + [
        "".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(2000)
    ]


def test_failed_commit_publishes_nothing(spark, output_dir):
    store = Store(spark, output_dir)
    store.publish("first", create_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    with pytest.raises(InterruptedError), store.commit() as txn:
        txn.write("first", create_df(spark, KEY_VALUE_SCHEMA, [(1, "new")]))
        txn.write("second", create_df(spark, KEY_VALUE_SCHEMA, []))
        assert tuples(store.read("first")) == {(1, "old"): 1}
        raise InterruptedError
    assert tuples(store.read("first")) == {(1, "old"): 1}
    assert "second" not in store.snapshot()


def test_snapshot_is_isolated_from_later_commits(spark, output_dir):
    store = Store(spark, output_dir)
    store.publish("table", create_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    old_snapshot = store.snapshot()
    store.publish("table", create_df(spark, KEY_VALUE_SCHEMA, [(2, "new")]))
    assert tuples(old_snapshot.read("table")) == {(1, "old"): 1}
    assert tuples(store.read("table")) == {(2, "new"): 1}


def test_later_of_two_concurrent_commits_is_rejected(spark, output_dir):
    store = Store(spark, output_dir)
    with pytest.raises(ConcurrentCommitError), store.commit() as txn:
        txn.write("table", create_df(spark, KEY_VALUE_SCHEMA, [(1, "slow")]))
        Store(spark, output_dir).publish(
            "table", create_df(spark, KEY_VALUE_SCHEMA, [(1, "fast")])
        )
    assert tuples(store.read("table")) == {(1, "fast"): 1}


def test_expose_recovers_from_interruption_without_data_loss(
    spark, output_dir, monkeypatch
):
    store = Store(spark, output_dir)
    original_move = files.move

    def move_then_fail(spark, source, target):
        original_move(spark, source, target)
        raise InterruptedError

    store.expose(
        table=store.publish("table", create_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    )
    new_df = store.publish("table", create_df(spark, KEY_VALUE_SCHEMA, [(2, None)]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_then_fail)
        store.expose(table=new_df)
    for _ in range(2):
        store.expose(table=new_df)

    assert read_csv(f"{output_dir}/current/table") == [{"key": "2", "value": ""}]
    (superseded_path,) = Path(output_dir).glob("superseded/*/table")
    assert read_csv(superseded_path) == [{"key": "1", "value": "old"}]


def test_keyed_table_matches_reference_dict_across_compactions(spark, output_dir):
    store = Store(spark, output_dir)
    table = KeyedTable("table", ("key",), compact_after=2)
    rng, expected = random.Random(0), {}
    for batch in range(6):
        deleted_key, *upserted_keys = rng.sample([None, 1, 2, 3, 4], 3)
        expected |= dict.fromkeys(upserted_keys, str(batch))
        expected.pop(deleted_key, None)
        with store.commit() as txn:
            df = create_df(
                spark, KEY_VALUE_SCHEMA, [(key, str(batch)) for key in upserted_keys]
            )
            table.upsert(
                txn, df, deleting=create_df(spark, "key int", [(deleted_key,)])
            )
        assert tuples(table.read(store.snapshot())) == Counter(expected.items())
        assert len(store.snapshot().paths("table")) <= 3


def test_only_changed_buckets_are_compacted(spark, output_dir):
    store = Store(spark, output_dir)
    table = KeyedTable("table", ("key",), compact_after=2)
    df = spark.range(20_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    with settings(spark, {BUCKET_BYTES_SETTING: "100000"}), store.commit() as txn:
        table.create(txn, df)
    initial_paths = set(store.snapshot().paths("table"))

    for batch in range(4):
        with store.commit() as txn:
            table.upsert(txn, create_df(spark, KEY_VALUE_SCHEMA, [(7, str(batch))]))

    assert (
        len(initial_paths) > 4
        and len(initial_paths - set(store.snapshot().paths("table"))) == 1
    )
    assert dict(table.read(store.snapshot()).collect()) == dict(df.collect()) | {7: "3"}


def test_published_csv_preserves_special_characters(spark, output_dir):
    rows = [
        *enumerate(generate_csv_edge_cases()),
        (None, "no key"),
        (-1, None),
        (-2, "long " * 5000),
    ]
    published_df = Store(spark, output_dir).publish(
        "table", create_df(spark, KEY_VALUE_SCHEMA, rows), "csv"
    )
    assert tuples(published_df) == Counter(rows)


def test_register_text_round_trips_through_csv_export(spark, tmp_path, output_dir):
    names = dict(enumerate([*generate_csv_edge_cases(), "", None]))
    schools = [
        school(urn, establishment_name=name, postcode=name)
        for urn, name in names.items()
    ]
    register_df = register_load(
        spark, write_tables(tmp_path, establishments=schools), output_dir
    )

    expected_names = {
        urn: None if name == "NA" else name for urn, name in names.items()
    }
    expected = ((urn, name, name) for urn, name in expected_names.items())
    assert tuples(register_df, "urn", "establishment_name", "postcode") == Counter(
        expected
    )
    assert list(Path(output_dir).rglob("establishments20210104.csv"))


def test_csv_load_accepts_extra_columns_and_header_variants(spark, tmp_path):
    (tmp_path / "establishment_links20210105.csv").write_bytes(
        b"URN,LinkURN,LinkName,LinkType,LinkEstablishedDate\r\n"
        b'1,2,"Oak, Ash",Successor,1-9-2019\r\n'
        b"3,,Elm,,\r\n"
    )
    links_df = link_load(
        spark, "unused", run_date=date(2021, 1, 5), cuts_dir=str(tmp_path)
    )
    assert [tuple(row)[1:] for row in links_df.orderBy("line_no").collect()] == [
        (1, 2, "Successor", date(2019, 9, 1)),
        (3, None, "", None),
    ]


def test_csv_lines_are_numbered_in_part_file_name_order(spark, tmp_path):
    export_dir = tmp_path / "establishment_links20210104.csv"
    export_dir.mkdir()
    for part, urns in enumerate([[1], range(2, 90), range(90, 99)]):
        lines = "".join(f"{urn},0,Successor,\n" for urn in urns)
        (export_dir / f"part-{part}.csv").write_text(
            f"URN,LinkURN,LinkType,LinkEstablishedDate\n{lines}"
        )
    links_df = link_load(spark, "unused", cuts_dir=str(tmp_path))
    assert tuples(links_df, "line_no", "urn") == Counter((n, n) for n in range(1, 99))


def test_csv_export_from_another_date_is_not_used(spark, tmp_path):
    (tmp_path / "establishments20210103.csv").write_text("urn\n1\n")
    with pytest.raises(FileNotFoundError, match="establishments20210104.csv"):
        register_load(spark, "unused", cuts_dir=str(tmp_path))


def test_schema_error_reports_missing_column(spark, tmp_path):
    path = f"{write_tables(tmp_path)}/historical_rows.parquet"
    pq.write_table(pq.read_table(path).drop_columns("quality_of_teaching"), path)
    with pytest.raises(
        SchemaError, match="lacks the expected columns: quality_of_teaching"
    ):
        historical_extract_load(spark, str(tmp_path))


def test_historical_rows_without_inspection_number_are_quarantined(
    spark, tmp_path, output_dir
):
    rows = [
        make_inspection(i, 1, number)
        for i, number in enumerate([None, " ", "NULL", " 12 "])
    ]
    input_dir = write_tables(tmp_path, historical_rows=rows)
    loaded_df = historical_extract_load(spark, input_dir, output_dir)
    assert set(tuples(loaded_df, "row_no", "inspection_id")) == {
        (2, "ITSNULL"),
        (3, "ITS12"),
    }
    quarantine_df = Store(spark, output_dir).read("historical_quarantine")
    assert set(tuples(quarantine_df, "row_no")) == {(0,), (1,)}


def test_scratch_tables_are_written_under_shared_root(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    assert get_shared_root(spark).removeprefix("file:") in file


def test_unreferenced_scratch_tables_are_cleaned_up(spark):
    tables = {"earlier": materialize(spark.range(3))}

    @tidy
    def inner():
        tables["draft"] = materialize(tables["earlier"])
        tables["inner result"] = materialize(tables["draft"])
        return tables["inner result"]

    @tidy
    def outer():
        tables["result"] = materialize(inner())
        return tables["result"].filter("id > 0")

    assert outer().count() == 2
    remaining = [
        name for name, df in tables.items() if files.exists(spark, df.inputFiles()[0])
    ]
    assert remaining == ["earlier", "result"]


def test_bucketed_scratch_table_aggregates_without_shuffle_and_can_be_dropped_early(
    spark,
):
    source_df = materialize(spark.range(50).selectExpr("id % 5 AS key"))

    @tidy
    def job():
        bucketed_df = materialize_in_buckets(source_df, 4, ["key"])
        counts_df = bucketed_df.groupBy("key").count()
        assert "Exchange" not in get_executed_plan(counts_df) and tuples(
            counts_df, "count"
        ) == {(10,): 5}
        file, *_ = bucketed_df.inputFiles()
        drop_materialized(bucketed_df.union(source_df))
        assert not files.exists(spark, file)

    job()
    assert source_df.count() == 50 and not spark.catalog.listTables()


def test_shared_root_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
