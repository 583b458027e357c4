"""Check that jobs with a SQL equivalent return the same schema and rows as their reference query."""

import pytest

from reelmart.llm import jobs, sql
from tests.helpers import assert_matches_sql

JOBS_AND_SQL = {
    jobs.suffix_array_dedup: sql.TEXT_WITHOUT_REPEATS,
    jobs.substring_dedup: sql.TEXT_WITHOUT_REPEATS,
    jobs.near_duplicates: sql.NEAR_DUPLICATE_CLASSES,
    jobs.benchmark_contamination: sql.CONTAMINATED_DOCUMENTS,
}


@pytest.mark.parametrize("job", JOBS_AND_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql_on_stored_tables(spark, medium_data, job):
    assert_matches_sql(job(spark, medium_data), medium_data, JOBS_AND_SQL[job])
