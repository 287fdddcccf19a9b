"""Every job with a SQL statement of its result returns the same rows as DuckDB running that SQL."""

import pytest

from compare import duck, duck_rows, spark_rows, sql_names, sql_of
from pagestream.plans import daily_jobs, log_jobs, merge_jobs, repair_jobs, serving, store_jobs, topic_jobs

NAMES = sql_names()


def job_of(name):
    for module in (log_jobs, topic_jobs, merge_jobs, store_jobs, serving, daily_jobs, repair_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_its_sql(spark, data_root, folder, name):
    data_dir = str(data_root / folder)
    job = job_of(name)
    got = job(spark, data_dir)
    con = duck(data_dir)
    want = duck_rows(con, sql_of(name))
    have = spark_rows(got)
    assert have == want, (name, list((have - want).items())[:3], list((want - have).items())[:3])


def test_columns_follow_the_sql(spark, small_dir):
    con = duck(small_dir)
    for name in NAMES:
        cols = [d[0] for d in con.execute(sql_of(name)).description]
        assert job_of(name)(spark, small_dir).columns == cols, name
