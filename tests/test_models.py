"""Tests for the ML jobs, evaluated on held-out data."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import isnotnull

from gradetrail.models import successors
from gradetrail.models.imputation import overall_grade_imputation
from gradetrail.models.risk import next_grade_risk
from gradetrail.models.trajectories import school_trajectory_clusters
from gradetrail.plans.stages import Stages
from gradetrail.session import run_concurrently
from gradetrail.sources.store import Store
from tests.support import run_reference_sql, copy_with_reordered_rows, tuples

JOBS = [
    next_grade_risk,
    overall_grade_imputation,
    successors.successor_match_model,
    school_trajectory_clusters,
]


def test_risk_model_meets_auc_and_calibration_thresholds(spark, sample_dir, output_dir):
    rows = next_grade_risk(spark, sample_dir, output_dir).collect()

    assert Counter(row[:3] for row in rows) == Counter(
        (
            record["urn"],
            record["seq_no"],
            record["next_grade"] and record["next_grade"] >= 3,
        )
        for record in run_reference_sql(sample_dir, "inspection_sequence")
        if record["next_grade"] is None
        or record["days_to_next"] >= (date(2017, 9, 1) - record["inspection_date"]).days
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    pos, neg = (
        [row.risk for row in rows if row.weak_next is label] for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(pos, neg)).mean() + 1) / 2
    assert auc >= 0.67
    assert abs(np.mean(pos + neg) - len(pos) / len(pos + neg)) <= 0.08
    assert Store(spark, output_dir).read("risk_quality").first().auc == pytest.approx(
        auc
    )


def test_grade_imputation_meets_accuracy_threshold(spark, sample_dir, output_dir):
    rows = overall_grade_imputation(spark, sample_dir, output_dir).collect()

    credited = run_reference_sql(sample_dir, "credited_versions")
    own_inspections = {row["inspection_id"]: row for row in credited if row["is_own"]}
    labelled = [row for row in rows if row.known_grade]
    inspection_dates = [
        own_inspections[row.inspection_id]["inspection_date"] for row in labelled
    ]
    assert all(day is None or day.year % 2 for day in inspection_dates)
    assert {row.predicted_grade for row in rows} == {1, 2, 3, 4}
    accuracy = np.mean([row.known_grade == row.predicted_grade for row in labelled])
    assert len(labelled) >= 300 and accuracy >= 0.8
    metrics = Store(spark, output_dir).read("imputation_quality").first()
    assert metrics.accuracy == pytest.approx(accuracy)


def test_successor_model_meets_accuracy_threshold(spark, sample_dir, output_dir):
    rows = successors.successor_match_model(spark, sample_dir, output_dir).collect()

    la_by_urn = {
        row["urn"]: row["la_name"]
        for row in run_reference_sql(sample_dir, "register_load")
    }
    predicted = [row for row in rows if row.predicted_urn]
    assert all(0 < row.score <= 1 and row.predicted_urn != row.urn for row in predicted)
    assert all(la_by_urn[row.urn] == la_by_urn[row.predicted_urn] for row in predicted)
    correct = [row.predicted_urn == row.linked_urn for row in rows if row.linked_urn]
    assert len(correct) >= 100 and np.mean(correct) >= 0.82
    store = Store(spark, output_dir)
    assert store.read("successor_quality").first().accuracy == pytest.approx(
        np.mean(correct)
    )
    assert store.read("successor_proposals").count() == sum(
        not row.linked_urn for row in predicted
    )


def test_fit_from_block_counts_matches_brute_force(spark, awkward_dir):
    stages = Stages(spark, awkward_dir)
    schools_df = successors.with_match_fields(stages.register)
    closed_df = schools_df.filter(isnotnull("close_date"))
    links = set(tuples(stages.admitted))
    all_schools = schools_df.collect()
    agreements = {
        (a.urn, b.urn): frozenset(
            field
            for field in successors.MATCH_FIELDS
            if a.closing[field] == b.opening[field] is not None
        )
        for a in closed_df.collect()
        for b in all_schools
        if a.la_name == b.la_name and a.urn != b.urn
    }
    pair_counts = Counter(agreements.values())
    link_counts = Counter(agreements[link] for link in links if link in agreements)

    def score_pattern(pattern):
        subsets = (
            subset for subset in successors.AGREEMENT_PATTERNS if subset <= pattern
        )
        return max((link_counts[s] / (pair_counts[s] + 1) for s in subsets), default=0)

    match_probs = successors.fit(closed_df, schools_df, stages.admitted)
    assert any(match_probs) and match_probs == list(
        map(score_pattern, successors.AGREEMENT_PATTERNS)
    )

    best_scores = defaultdict(float)
    for (urn, _), pattern in agreements.items():
        best_scores[urn] = max(best_scores[urn], score_pattern(pattern))
    predicted = successors.predict_successors(
        closed_df, schools_df, match_probs
    ).collect()
    assert {row.urn: row.score for row in predicted} == {
        urn: p for urn, p in best_scores.items() if p
    }
    assert all(score_pattern(agreements[row[:2]]) == row.score for row in predicted)


def test_clusters_explain_most_variance(spark, sample_dir, output_dir):
    clusters = defaultdict(list)
    schools = school_trajectory_clusters(spark, sample_dir, output_dir).collect()
    for _, *point, cluster_id in schools:
        clusters[cluster_id].append(point)

    def sum_squared_errors(points):
        return np.var(points, axis=0).sum() * len(points)

    assert set(clusters) <= set(range(5))
    all_points = np.concatenate(list(clusters.values()))
    assert sum(map(sum_squared_errors, clusters.values())) <= 0.42 * sum_squared_errors(
        all_points
    )
    lengths = Counter(
        row["urn"] for row in run_reference_sql(sample_dir, "inspection_sequence")
    )
    assert len(all_points) == sum(length >= 3 for length in lengths.values())
    for cluster_id, *centroid, size in (
        Store(spark, output_dir).read("cluster_centres").collect()
    ):
        assert size == len(clusters[cluster_id])
        assert centroid == pytest.approx(np.mean(clusters[cluster_id], axis=0))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_ignores_row_order_and_handles_empty_input(
    spark, awkward_dir, empty_dir, tmp_path, job
):
    input_dirs = (
        awkward_dir,
        copy_with_reordered_rows(awkward_dir, tmp_path),
        empty_dir,
    )
    runs = (
        lambda input_dir=input_dir: tuples(job(spark, input_dir))
        for input_dir in input_dirs
    )
    original_result, reordered_result, empty_result = run_concurrently(spark, *runs)
    assert original_result and original_result == reordered_result
    assert not empty_result
