"""Validate estimates against exact counts, and predictions against held-out labels."""

import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from statistics import fmean

import pytest

from aliquot.jobs import models
from tests.brute_force.model import (
    distinct_filled,
    normalize_text,
    group_by,
    get_model,
    drop_nulls,
    seconds_between,
)
from tests.builders import sample, write_dataset
from tests.compare import assert_rows

SPRING = datetime(2024, 3, 1, tzinfo=UTC)
AUTUMN = datetime(2024, 9, 1, tzinfo=UTC)


@pytest.fixture(params=["messy", "sf0.01", "sf0.1"])
def data_dir(request, data_root, messy_dir):
    return messy_dir if request.param == "messy" else f"{data_root}/{request.param}"


def make_landing_rows(*timestamped_samples):
    return [
        (
            version,
            "lab",
            f"{record['primaryId']}_sample.json",
            time,
            time,
            json.dumps(record),
        )
        for version, (time, record) in enumerate(timestamped_samples)
    ]


def is_modified_since_cutoff(model, primary_id):
    modified_at = model.newest["lab", f"{primary_id}_sample.json"].modified_at
    return modified_at >= datetime(2024, 7, 1, tzinfo=UTC)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows = get_model(data_dir).bronze_samples
    rows_by_period = {"all": rows, **group_by(rows, lambda row: row.stamp[:7])}
    result = models.approx_distinct_entities(spark, data_dir).collect()
    assert sorted(row.period for row in result) == sorted(rows_by_period)
    for period, versions, *estimates in result:
        assert versions == len(rows_by_period[period])
        for estimate, column in zip(estimates, (1, 5, 0), strict=True):
            exact = distinct_filled(row.ids[column] for row in rows_by_period[period])
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_count_is_zero_for_missing_values(spark, tmp_path):
    files = make_landing_rows((SPRING, {"primaryId": "S1", "cmoPatientId": ""}))
    folder = write_dataset(tmp_path, landed_files=files)
    expected = [("2024-02", 1, 1, 0, 0), ("all", 1, 1, 0, 0)]
    assert_rows(models.approx_distinct_entities(spark, folder), expected)


def test_lag_percentiles_are_within_rank_tolerance(spark, data_dir):
    versions = get_model(data_dir).versions
    groups = group_by(versions, lambda v: (v.destination, f"{v.modified_at:%Y-%m}"))
    result = models.approx_ingest_lag(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(groups)
    for row in result:
        lags = sorted(
            seconds_between(v.modified_at, v.scanned_at) for v in groups[row[:2]]
        )
        assert (row.versions, row.max_lag) == (len(lags), lags[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(1, math.floor((quantile - 0.005) * len(lags)))
            max_rank = min(len(lags), math.ceil((quantile + 0.005) * len(lags)))
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


def test_finds_all_hot_keys(spark, data_dir):
    exact = Counter(version.file for version in get_model(data_dir).versions)
    result = models.approx_hot_keys(spark, data_dir).collect()
    tolerance = 0.0005 * exact.total()
    assert {row[:2] for row in result} >= {
        file for file in exact if exact[file] >= 2 * tolerance
    }
    for row in result:
        assert row.total_versions == exact.total()
        assert (
            exact[row[:2]] >= tolerance
            and abs(row.versions - exact[row[:2]]) <= tolerance
        )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 600 = 1 THEN 'warm' ELSE string(id) END"
    ids_df = spark.range(600_000, numPartitions=3)
    versions_df = ids_df.selectExpr("'lab' AS destination", f"{key_expr} AS object_key")
    versions_df.write.parquet(str(tmp_path / "landed_files.parquet"))
    result = models.approx_hot_keys(spark, str(tmp_path)).collect()
    estimates = {row.object_key: row.versions for row in result}
    assert estimates == {
        "hot": pytest.approx(200_000, abs=300),
        "warm": pytest.approx(1000, abs=300),
    }


def test_failure_risks_rank_held_out_samples(spark, data_dir, messy_dir):
    model = get_model(data_dir)
    result = models.qc_failure_model(spark, data_dir).collect()
    labels = {
        primary_id: any(
            normalize_text(report["investigatorDecision"]) == "fail"
            for report in reports
        )
        for primary_id, record in model.samples.items()
        if (reports := drop_nulls(record["qcReports"]))
        and is_modified_since_cutoff(model, primary_id)
    }
    assert sorted(row[:2] for row in result) == sorted(labels.items())
    assert all(0 <= row.risk <= 1 for row in result)
    if data_dir != messy_dir:
        failed = [row.risk for row in result if row.failed]
        passed = [row.risk for row in result if not row.failed]
        auc = fmean((a > b) + (a == b) / 2 for a in failed for b in passed)
        assert auc >= (0.75 if len(result) >= 2000 else 0.65)
        if len(result) >= 2000:
            assert fmean(failed + passed) == pytest.approx(
                len(failed) / len(result), abs=0.04
            )


def test_held_out_labels_do_not_leak_into_risk_scores(spark, tmp_path):
    def make_labeled_sample(index, decision):
        reports = [{"investigatorDecision": decision}]
        return sample(f"S{index}", preservation=f"kind {index % 2}", qcReports=reports)

    def predict_risks(name, training_decisions, held_out_decision):
        samples = [
            (SPRING, make_labeled_sample(n, decision))
            for n, decision in enumerate(training_decisions)
        ]
        samples += [
            (AUTUMN, make_labeled_sample(n, held_out_decision)) for n in (100, 101)
        ]
        folder = write_dataset(
            tmp_path / name, landed_files=make_landing_rows(*samples)
        )
        return [
            row.risk for row in sorted(models.qc_failure_model(spark, folder).collect())
        ]

    baseline_risks = predict_risks("passing", ["fail", "pass"] * 6, "pass")
    assert baseline_risks[0] > 0.5 > baseline_risks[1]
    assert predict_risks("failing", ["fail", "pass"] * 6, "fail") == pytest.approx(
        baseline_risks
    )
    assert len(set(predict_risks("one_label", ["pass"] * 4, "fail"))) == 1


def test_predicts_tumor_labels_for_held_out_samples(spark, data_dir, messy_dir):
    model = get_model(data_dir)
    result = models.tumor_normal_imputation(spark, data_dir).collect()
    labels = {
        primary_id: {"tumor": "tumor", "normal": "normal"}.get(
            normalize_text(record["tumorOrNormal"])
        )
        for primary_id, record in model.samples.items()
    }
    expected = [
        (key, label)
        for key, label in labels.items()
        if not label or is_modified_since_cutoff(model, key)
    ]
    assert sorted(row[:2] for row in result) == sorted(expected)
    assert all(0 <= row.p_tumor <= 1 for row in result)
    assert all((row.p_tumor >= 0.5) == (row.predicted == "tumor") for row in result)
    if data_dir != messy_dir:
        correct = [row.predicted == row.label for row in result if row.label]
        assert fmean(correct) >= (0.89 if len(correct) >= 2000 else 0.82)


def test_forecast_error_is_comparable_to_baseline(spark, data_dir):
    counts = Counter(
        (v.destination, v.modified_at.date()) for v in get_model(data_dir).versions
    )
    last_day = max(day for _, day in counts)
    expected = []
    for destination in {destination for destination, _ in counts}:
        for days_ago in range(28):
            day = last_day - timedelta(days_ago)
            baseline_dates = [
                last_day - timedelta(28 + days_ago % 7 + 7 * week) for week in range(8)
            ]
            baseline = fmean(counts[destination, date] for date in baseline_dates)
            expected.append((destination, day, counts[destination, day], baseline))

    forecast_df = models.write_volume_forecast(spark, data_dir)
    assert_rows(forecast_df.drop("forecast"), expected)
    rows = forecast_df.collect()
    assert all(0 <= row.forecast < math.inf for row in rows)
    mae = fmean(abs(row.forecast - row.actual) for row in rows)
    assert mae <= 1.25 * fmean(abs(row.baseline - row.actual) for row in rows) + 1


def test_forecast_is_robust_to_volume_spikes(spark, tmp_path):
    def get_daily_volume(day):
        return 500 if day in (50, 110) else 2 if day % 7 > 4 else 10

    times = [
        SPRING + timedelta(day)
        for day in range(112)
        for _ in range(get_daily_volume(day))
    ]
    folder = write_dataset(
        tmp_path,
        landed_files=make_landing_rows(*((time, sample("S1")) for time in times)),
    )
    for row in models.write_volume_forecast(spark, folder).collect():
        weekday = (row.write_date - SPRING.date()).days % 7
        assert row.forecast == pytest.approx(get_daily_volume(weekday), abs=0.1)


def test_forecast_tracks_upward_trend(spark, tmp_path):
    times = [
        SPRING + timedelta(day) for day in range(200) for _ in range(20 + day // 2)
    ]
    folder = write_dataset(
        tmp_path, landed_files=make_landing_rows(*((t, sample("S1")) for t in times))
    )
    rows = models.write_volume_forecast(spark, folder).collect()
    mae = fmean(abs(row.forecast - row.actual) for row in rows)
    assert mae <= 1.05 * fmean(abs(row.baseline - row.actual) for row in rows)


def test_forecast_trains_on_full_history(spark, tmp_path):
    times = [
        SPRING + timedelta(day) for day in [*range(0, 140, 7), 399] for _ in range(3)
    ]
    folder = write_dataset(
        tmp_path, landed_files=make_landing_rows(*((t, sample("S1")) for t in times))
    )
    rows = models.write_volume_forecast(spark, folder).where("forecast > 0").collect()
    assert [row.write_date.weekday() for row in rows] == [SPRING.weekday()] * 4


def test_injected_anomalies_rank_first(spark, tmp_path):
    def make_sample(index, **overrides):
        panel = f"panel {index % 3}"
        fields = {"species": "human", "genePanel": panel, "baitSet": f"{panel} baits"}
        fields["libraries"] = [{"libraryConcentrationNgul": 15.0 + index % 3}]
        return SPRING, sample(f"S{index}", **(fields | overrides))

    anomalies = [
        make_sample(300, species="mouse"),
        make_sample(303, baitSet="panel 1 baits"),
        make_sample(306, libraries=[{"libraryConcentrationNgul": 9000.0}]),
    ]
    folder = write_dataset(
        tmp_path,
        landed_files=make_landing_rows(*map(make_sample, range(90)), *anomalies),
    )
    ranked = models.metadata_anomaly_scores(spark, folder).orderBy("rank").collect()
    anomalous_fields = {row.primary_id: row.oddest_field for row in ranked[:3]}
    assert anomalous_fields == {
        "S300": "species",
        "S303": "baitSet",
        "S306": "libraryConcentrationNgul",
    }
    assert all(row.score == 0 and row.oddest_field is None for row in ranked[3:])


def test_ranks_all_current_samples_by_anomaly_score(spark, messy_dir):
    ranked = models.metadata_anomaly_scores(spark, messy_dir).orderBy("rank").collect()
    assert sorted(row.primary_id for row in ranked) == sorted(
        get_model(messy_dir).samples
    )
    assert [row.rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
