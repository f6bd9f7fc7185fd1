"""Compare each exact-result job with its brute-force reference and, where defined, its SQL."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import duckdb
import pytest

from aliquot.catalog import JOBS
from aliquot.jobs import (
    bus_sql,
    feed_sql,
    history_sql,
    models,
    monitors_sql,
    tables_sql,
)
from aliquot.operators.timeline import MAX_GROUP_ROWS_SETTING
from aliquot.schemas import INPUT_TABLES
from tests.brute_force import EXPECTED
from tests.brute_force.model import get_model
from tests.compare import assert_rows

EXACT_MATCH_JOBS = [name for name in JOBS if name in EXPECTED]
SQL_STATEMENTS = {
    name.lower(): statement
    for module in (bus_sql, feed_sql, history_sql, monitors_sql, tables_sql)
    for name, statement in vars(module).items()
    if name.lower() in JOBS
}

# Run the messy dataset with large-cluster query plans and other non-default session settings.
MESSY_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.caseSensitive": "true",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="module")
def runs(request, spark, lab_dir, messy_dir, empty_dir):
    """Run the selected tests' jobs concurrently, since small jobs spend most of their time idle."""
    folders = {"lab": lab_dir, "messy": messy_dir, "empty": empty_dir}

    def run_job(name, data):
        session = spark.newSession()
        for key, value in MESSY_SETTINGS.items() if data == "messy" else ():
            session.conf.set(key, value)
        return JOBS[name](session, folders[data]).toArrow()

    selected_tests = (
        item for item in request.session.items if "runs" in item.fixturenames
    )
    cases = dict.fromkeys(
        (i.callspec.params["name"], i.callspec.params["data"]) for i in selected_tests
    )
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, name, data):
    return runs[name, data].result()


def test_only_model_and_custom_schema_jobs_lack_brute_force_reference():
    exempt = {name for name, job in JOBS.items() if job.__module__ == models.__name__}
    assert set(JOBS) - set(EXACT_MATCH_JOBS) == exempt | {"clinical_full_decode"}


@pytest.mark.parametrize("data", ["lab", "messy"])
@pytest.mark.parametrize("name", EXACT_MATCH_JOBS)
def test_job_matches_brute_force(request, result, name, data):
    expected = list(EXPECTED[name](get_model(request.getfixturevalue(f"{data}_dir"))))
    assert expected
    assert_rows(result, expected)


@pytest.mark.parametrize("data", ["lab"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(result, lab_dir, name, data):
    def localize_to_utc(value):
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.read_parquet(f"{lab_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(SQL_STATEMENTS[name])
        assert result.column_names == expected.columns
        assert_rows(result, [map(localize_to_utc, row) for row in expected.fetchall()])


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_input(result, name, data):
    assert result.num_rows == 0
