"""Streams process each record exactly once despite restarts, late data and duplicate deliveries."""

import os
import random

import pytest
from gradetrail.sources.store import Store
from gradetrail.streaming import extracts, history, register
from tests.support import (
    read_rows,
)

FEEDS = {
    extracts.stream_extract_landing: ["monthly_rows"],
    extracts.stream_latest_rating: ["monthly_rows"],
    extracts.stream_publication_counts: ["monthly_rows"],
    extracts.stream_drift_alerts: ["workbook_sheets"],
    register.stream_register_activity: ["register_updates"],
    register.stream_closure_links: ["register_updates", "establishment_links"],
    history.stream_history_refresh: ["monthly_rows"],
}


def test_landing_log_accounts_for_every_row(spark, awkward_dir, output_dir):
    for _ in range(2):
        landed_df = extracts.stream_extract_landing(spark, awkward_dir, output_dir)

    log = Store(spark, output_dir).read(extracts.LANDING_LOG).orderBy("batch").collect()
    assert [entry.batch for entry in log] == [0, 1, 2]
    assert sum(entry.received for entry in log) == len(
        read_rows(awkward_dir, "monthly_rows")
    )
    assert sum(entry.landed for entry in log) == landed_df.count()
    assert all(entry.repeats > 0 and entry.not_inspections > 0 for entry in log)
