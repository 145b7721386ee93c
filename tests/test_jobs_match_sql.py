"""Compare every job that can be expressed in SQL with its DuckDB reference query.

The edge-case dataset (`awkward_dir`) runs with settings that force the hot-key code paths.
"""

import pytest

from frostline import jobs
from tests.expected_results import IGNORED_COLUMNS, EXPECTED_SQL_BY_JOB
from tests.support import STRESS_SETTINGS, assert_matches_sql, session_settings

SETTINGS = {"sample_dir": {}, "awkward_dir": STRESS_SETTINGS, "empty_dir": {}}


def assert_job_matches_sql(spark, _folder, name, data_dir, settings):
    with session_settings(spark, settings):
        result_df = getattr(jobs, name)(spark, data_dir)
        assert_matches_sql(
            result_df.drop(*IGNORED_COLUMNS.get(name, [])),
            data_dir,
            EXPECTED_SQL_BY_JOB[name],
        )


@pytest.mark.parametrize(("data_dir", "settings"), SETTINGS.items(), ids=SETTINGS)
@pytest.mark.parametrize("name", EXPECTED_SQL_BY_JOB)
def test_job_matches_sql(request, side_by_side, name, data_dir, settings):
    side_by_side(request, assert_job_matches_sql)
