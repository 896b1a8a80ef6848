"""Every job with reference SQL agrees with it on the small tables full of odd rows."""

import pytest

from tablier import jobs
from tablier.plans import oracles
from tests.oracle import compare


@pytest.mark.parametrize("name", oracles.available())
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    compare(getattr(jobs, name)(spark, odd), oracles.sql(name), odd)
