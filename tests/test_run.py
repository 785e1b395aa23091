from tessera import run


def test_cli_runs_a_job(spark, sf001, tmp_path):
    out = str(tmp_path / "counts")
    run.main(["--tables", sf001, "--job", "daily_amount", "--out", out])
    assert spark.read.parquet(out).count() > 0
