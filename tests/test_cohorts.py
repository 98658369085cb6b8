import pytest

from shopflow.plans import cohorts
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [(cohorts.purchase_funnel, cohorts.PURCHASE_FUNNEL_SQL),
                                      (cohorts.device_retention, cohorts.DEVICE_RETENTION_SQL),
                                      ])
def test_job_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)
