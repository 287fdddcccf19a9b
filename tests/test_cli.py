"""The command-line runner writes a job's result."""

from pagestream import cli


def test_job_writes_its_result(spark, small_dir, tmp_path):
    out = tmp_path / "count"
    cli.main(["job", "domain_count", "--data-dir", small_dir, "--param", "domain=facts.datahub.example",
              "--output", str(out)])
    rows = spark.read.parquet(str(out)).collect()
    assert [(r["domain"], r["page_count"] > 0) for r in rows] == [("facts.datahub.example", True)]


def test_whole_numbers_reach_the_job(spark, small_dir, tmp_path):
    out = tmp_path / "latest"
    cli.main(["job", "latest_events", "--data-dir", small_dir, "--param", "n=10", "--output", str(out)])
    assert spark.read.parquet(str(out)).count() == 10
