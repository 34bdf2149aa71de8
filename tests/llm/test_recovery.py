"""Tests that operators return the same rows after shuffle data is lost, as on executor failure."""

import pytest

from reeltally.llm.corpus import read_corpus_table
from reeltally.llm.packing import pack_documents
from reeltally.llm.repeated_passages import remove_repeated_passages
from tests.support import assert_same_rows


def invalidate_shuffle_outputs(spark):
    """Unregister all shuffle outputs to force Spark to recompute them."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def collect_and_count_tasks(df, job_group):
    sc = df.sparkSession.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = df.collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return rows, sum(stage.numCompletedTasks for stage in stages if stage)


@pytest.mark.parametrize("operator", [pack_documents, remove_repeated_passages])
def test_recomputing_lost_shuffle_outputs_gives_same_result(
    spark_at_scale, tiny_dir, operator
):
    result_df = operator(
        read_corpus_table(spark_at_scale, tiny_dir, "documents").repartition(3)
    )
    expected = result_df.collect()
    invalidate_shuffle_outputs(spark_at_scale)
    recomputed_rows, num_tasks = collect_and_count_tasks(result_df, operator.__name__)
    assert num_tasks > 3
    assert_same_rows(recomputed_rows, expected)


def test_packing_is_independent_of_row_order_within_partition(spark, tiny_dir):
    corpus_table = read_corpus_table(spark, tiny_dir, "documents").toArrow()
    ascending_df, descending_df = (
        pack_documents(
            spark.createDataFrame(corpus_table.sort_by([("doc_id", order)])).coalesce(1)
        )
        for order in ("ascending", "descending")
    )
    assert_same_rows(ascending_df, descending_df.collect())
