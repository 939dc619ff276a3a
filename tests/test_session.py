from backoffice.session import LARGE_RUN_SETTINGS, ensure_checkpoint_dir, new_run_id, shared_dir


def test_job_folders_live_under_the_checkpoint_folder(spark):
    base = ensure_checkpoint_dir(spark)
    path = shared_dir(spark, "feeds", "x")
    assert path.startswith(base.rstrip("/")) and path.endswith("/feeds/x")


def test_run_ids_differ():
    assert new_run_id() != new_run_id()


def test_large_run_settings_are_spark_settings():
    assert all(k.startswith("spark.") for k in LARGE_RUN_SETTINGS)
    assert LARGE_RUN_SETTINGS["spark.sql.streaming.stateStore.providerClass"].endswith(
        "RocksDBStateStoreProvider")
