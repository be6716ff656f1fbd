from strata.session import CLUSTER_DEFAULTS, SESSION_DEFAULTS, build_session, shared_root, work_folder


def test_work_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = work_folder(spark, "job"), work_folder(spark, "job")
    assert a != b
    assert a.startswith(f"{root}/strata/job-") and b.startswith(f"{root}/strata/job-")


def test_session_settings(spark):
    same = build_session("again", conf={"spark.sql.shuffle.partitions": "8"})
    assert same is spark or same.sparkContext is spark.sparkContext
    assert SESSION_DEFAULTS["spark.sql.adaptive.enabled"] == "true"
    assert int(CLUSTER_DEFAULTS["spark.sql.shuffle.partitions"]) >= 1000
    assert "RocksDB" in CLUSTER_DEFAULTS["spark.sql.streaming.stateStore.providerClass"]
