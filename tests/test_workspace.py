from clicklens.plans.workspace import materialize, new_run_dir, shared_dir


def test_shared_dir_and_materialize(spark):
    base = shared_dir(spark)
    assert base and new_run_dir(spark, "x").startswith(base + "/x-")
    df = materialize(spark.range(10).selectExpr("id * 2 AS v"))
    assert sorted(r.v for r in df.collect()) == list(range(0, 20, 2))
