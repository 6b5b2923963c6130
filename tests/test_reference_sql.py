"""Every job with a reference statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from duckcheck import bag_difference, duck
from unifeed.plans import analytics, audits, jobs
from unifeed.plans.reference import APPROXIMATE_STATEMENTS, REPORT_STATEMENTS, STATEMENTS

MODULES = (jobs, analytics, audits)


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_equals_statement(spark, sf001, name):
    got = _job(name)(spark, sf001)
    only_got, only_expected = bag_difference(duck(sf001), got, STATEMENTS[name])
    assert not only_got and not only_expected, (only_got[:3], only_expected[:3])


@pytest.mark.parametrize("name", sorted(REPORT_STATEMENTS))
def test_report_equals_statement_except_run_time(spark, sf001, name):
    got = _job(name)(spark, sf001).drop("_last_updated")
    only_got, only_expected = bag_difference(duck(sf001), got, REPORT_STATEMENTS[name])
    assert not only_got and not only_expected, (only_got[:3], only_expected[:3])


@pytest.mark.parametrize("name", sorted(APPROXIMATE_STATEMENTS))
def test_floating_job_equals_statement(spark, sf001, name):
    got = _job(name)(spark, sf001)
    only_got, only_expected = bag_difference(duck(sf001), got, APPROXIMATE_STATEMENTS[name],
                                             significant=9)
    assert not only_got and not only_expected, (only_got[:3], only_expected[:3])
