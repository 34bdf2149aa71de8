"""Test that config overrides and concurrent actions leave the caller's session unchanged."""

from threading import Barrier

import pytest

from reeltally.session import clone_session, run_concurrently
from reeltally.sources.tables import read_table
from reeltally.streaming.message_log import MessageLog

TIME_ZONE_KEY = "spark.sql.session.timeZone"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def test_cloned_session_inherits_config_and_isolates_overrides(spark_at_scale):
    cloned_session = clone_session(
        spark_at_scale, {"spark.sql.shuffle.partitions": "7"}
    )
    assert (
        cloned_session.conf.get(TIME_ZONE_KEY)
        == spark_at_scale.conf.get(TIME_ZONE_KEY)
        != "UTC"
    )
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "7"
    assert spark_at_scale.conf.get("spark.sql.shuffle.partitions") == "3"


@pytest.mark.parametrize("callers_choice", [False, True])
def test_stream_uses_caller_session_and_defaults_to_rocksdb_state_store(
    spark, edge_dir, tmp_path, callers_choice
):
    conf = (
        {STATE_STORE_PROVIDER_KEY: spark.conf.get(STATE_STORE_PROVIDER_KEY)}
        if callers_choice
        else {}
    )
    session = clone_session(spark, conf)
    job = MessageLog(session, str(tmp_path / "inbox"), str(tmp_path / "job"))
    read_table(spark, edge_dir, "rating_feed").write.parquet(job.inbox)
    (query,) = job.start("1 second")
    try:
        assert [active.id for active in session.streams.active] == [query.id]
        assert session.conf.get(STATE_STORE_PROVIDER_KEY, None) == conf.get(
            STATE_STORE_PROVIDER_KEY
        )
        query.processAllAvailable()
        assert ("rocksdb" in query.recentProgress[0].json) != callers_choice
    finally:
        query.stop()


def test_actions_run_concurrently_and_inherit_scheduler_pool(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def get_scheduler_pool():
        barrier.wait()
        return context.getLocalProperty("spark.scheduler.pool")

    context.setLocalProperty("spark.scheduler.pool", "reports")
    try:
        assert run_concurrently(spark, get_scheduler_pool, get_scheduler_pool) == [
            "reports",
            "reports",
        ]
    finally:
        context.setLocalProperty("spark.scheduler.pool", None)


def test_action_error_is_raised_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
