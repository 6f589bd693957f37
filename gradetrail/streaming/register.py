"""Streaming jobs for the register's change feed and establishment links."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, expr, window

from gradetrail.operators.checks import strict_union
from gradetrail.operators.joins import (
    date_bucket,
    semi_join,
    adjacent_date_buckets,
    salted_join,
    anti_join,
)
from gradetrail.plans.links import is_successor_link
from gradetrail.plans.register import is_closed, parse_links, parse_updates
from gradetrail.session import run_concurrently
from gradetrail.sources.keyed import KeyedTable
from gradetrail.sources.ledger import IdIndex
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Draft, Store
from gradetrail.streaming.feeds import read_table_stream, stream_to_store

ACTIVITY = KeyedTable("register_activity", ("window_start",))
COUNTED_UPDATES = IdIndex("counted_updates", "update_id")
CLOSURES = KeyedTable("closures", ("urn", "update_id"), rows_stay=True)
SUCCESSIONS = KeyedTable("successions", ("urn", "line_no"), rows_stay=True)
CLOSURE_LINKS = KeyedTable("closure_links", ("update_id", "line_no"))

LATE_AFTER = "INTERVAL 24 HOURS"
MAX_LINK_GAP_DAYS = 90

_CLOSURE_COLUMNS = ("update_id", "urn", "close_date")
_SUCCESSION_COLUMNS = ("line_no", "urn", "link_urn", "link_established_date")


def aggregate_weekly_activity(updates: DataFrame) -> DataFrame:
    """Count raw updates, deletes and late arrivals in 7-day windows that slide daily at midnight."""
    return (
        updates.groupBy(window("changed_at", "7 days", "1 day"))
        .agg(
            expr("count(*) AS updates"),
            expr("count_if(change_type = 'delete') AS deletes"),
            expr(f"count_if(received_at > changed_at + {LATE_AFTER}) AS late_updates"),
        )
        .selectExpr(
            "date(window.start) AS window_start", "updates", "deletes", "late_updates"
        )
    )


def fold_activity(draft: Draft, batch: DataFrame) -> None:
    """Add previously unseen updates to the stored counts for their weekly windows."""
    updates = batch.select("update_id", "change_type", "changed_at", "received_at")
    new_counts = aggregate_weekly_activity(COUNTED_UPDATES.add_new(draft, updates))
    ACTIVITY.ensure(draft, new_counts)
    partial_counts = strict_union(
        new_counts, ACTIVITY.read(draft, among=new_counts.select("window_start"))
    )
    ACTIVITY.upsert(
        draft, partial_counts.groupBy("window_start").sum().toDF(*new_counts.columns)
    )


def stream_register_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Monitor register changes for spikes, deletes and late arrivals over sliding 7-day windows."""
    store = Store(spark, output_dir)
    stream_to_store(
        store,
        read_table_stream(store, "register_updates", input_dir, inbox_dir),
        fold_activity,
    )
    return ACTIVITY.read(store.snapshot())


def match_closures(closures: DataFrame, successions: DataFrame) -> DataFrame:
    """Join each closure to its school's successor links dated within MAX_LINK_GAP_DAYS of it."""
    buckets = explode(adjacent_date_buckets("close_date", MAX_LINK_GAP_DAYS))
    bucketed_closures = closures.withColumn("band", buckets)
    bucketed_links = successions.withColumn(
        "band", date_bucket("link_established_date", MAX_LINK_GAP_DAYS)
    )
    return (
        salted_join(
            bucketed_closures, bucketed_links, ["urn", "band"], spread_by="update_id"
        )
        .withColumn("gap_days", datediff("link_established_date", "close_date"))
        .filter(F.abs("gap_days") <= MAX_LINK_GAP_DAYS)
        .select("update_id", "line_no", "urn", "close_date", "link_urn", "gap_days")
    )


def fold_closures(draft: Draft, batch: DataFrame) -> None:
    """Join the new records from each feed to all known records from the other.

    An unmatched closure is stored with a null line_no until a matching link arrives.
    """
    batch = materialize(batch.distinct())

    def read_and_insert(
        table: KeyedTable, columns: tuple[str, ...]
    ) -> tuple[DataFrame, DataFrame]:
        incoming = batch.select(*columns).dropna()
        table.ensure(draft, incoming)
        return table.read(draft, among=batch.select("urn")), table.add_new(
            draft, incoming
        )

    (old_closures, new_closures), (old_successions, new_successions) = run_concurrently(
        draft.spark,
        partial(read_and_insert, CLOSURES, _CLOSURE_COLUMNS),
        partial(read_and_insert, SUCCESSIONS, _SUCCESSION_COLUMNS),
    )
    matches = materialize(
        strict_union(
            match_closures(
                new_closures, strict_union(old_successions, new_successions)
            ),
            match_closures(old_closures, new_successions),
        )
    )
    unmatched_closures = anti_join(new_closures, matches, ["update_id"])
    matched_old_closures = semi_join(old_closures, matches, ["update_id"])
    CLOSURE_LINKS.upsert(
        draft,
        matches.unionByName(unmatched_closures, allowMissingColumns=True),
        deleting=matched_old_closures.selectExpr(
            "update_id", "bigint(NULL) AS line_no"
        ),
    )


def stream_closure_links(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Incrementally match reported closures to successor links, regardless of which arrives first."""
    store = Store(spark, output_dir)
    updates = parse_updates(
        read_table_stream(store, "register_updates", input_dir, inbox_dir)
    )
    links = parse_links(
        read_table_stream(store, "establishment_links", input_dir, inbox_dir)
    )
    closures = (
        updates.filter(~col("is_delete") & is_closed())
        .select(*_CLOSURE_COLUMNS)
        .dropna()
    )
    successions = (
        links.filter(is_successor_link()).select(*_SUCCESSION_COLUMNS).dropna()
    )
    stream_to_store(
        store,
        closures.unionByName(successions, allowMissingColumns=True),
        fold_closures,
    )
    return CLOSURE_LINKS.read(store.snapshot())
