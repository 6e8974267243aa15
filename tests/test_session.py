from streamlens.session import DEFAULT_CONF, apply_job_conf, new_run_dir, shared_dir


def test_run_folders_are_new_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_job_settings(spark):
    apply_job_conf(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert "RocksDB" in DEFAULT_CONF["spark.sql.streaming.stateStore.providerClass"]
