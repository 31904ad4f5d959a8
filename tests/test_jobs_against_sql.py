"""Test that every job with a reference SQL file returns exactly the same result as that SQL."""

from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tillhouse import plans

JOBS = {file.stem: file for file in sorted(Path(plans.__file__).parent.glob("*/*.sql"))}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(result_of, source_dir, name):
    assert_matches_sql(
        result_of(name), source_dir, JOBS[name].read_text(encoding="utf-8")
    )
