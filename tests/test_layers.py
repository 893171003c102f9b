"""Layer tables after whole and restarted runs."""

from lakeworks import jobs


def test_a_restarted_run_ends_as_a_whole_one(spark, sf0001):
    whole, restarted = (sorted(map(tuple, job(spark, sf0001).collect())) for job in (jobs.etl_run, jobs.etl_restart))
    assert whole == restarted and len(whole) == 8
