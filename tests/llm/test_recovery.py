"""Fault-tolerance tests that simulate executor loss by repeatedly discarding shuffle output."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import corpus_pipeline
from hitscope.llm import queries
from tests.helpers import collect_sorted_tuples


@contextmanager
def losing_shuffle_output(spark) -> Iterator[set[int]]:
    """Unregister all map output once per job that reads shuffle data. Yield the set of affected job IDs."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    map_output_tracker = spark_env.mapOutputTracker()
    host = spark_env.blockManager().blockManagerId().host()
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.002):
            for job_id in set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                if len(status_tracker.getJobInfo(job_id).stageIds) > 1:
                    map_output_tracker.removeOutputsOnHost(host)
                    affected_job_ids.add(job_id)

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        injector_thread.join()


def normalize_result(df: DataFrame) -> list[tuple]:
    """Collect sorted rows, identifying each sequence by its first piece because sequence IDs are arbitrary."""
    if "sequence_id" in df.columns:
        first_piece = F.min_by(F.concat_ws(":", "doc_id", "piece"), "offset").over(
            Window.partitionBy("sequence_id")
        )
        df = df.withColumn("sequence_id", first_piece)
    return collect_sorted_tuples(df)


@pytest.mark.parametrize(
    "query",
    [queries.exact_copies, corpus_pipeline.run],
    ids=["exact copies", "pipeline"],
)
def test_results_are_unchanged_after_stage_retries(spark, data_dirs, query):
    expected = normalize_result(query(spark, data_dirs["sf0.01"]))
    with losing_shuffle_output(spark) as affected_job_ids:
        actual = normalize_result(query(spark, data_dirs["sf0.01"]))
    status_store = spark.sparkContext._jsc.sc().statusStore()
    assert actual == expected
    if not any(
        status_store.job(job_id).numFailedTasks() for job_id in affected_job_ids
    ):
        pytest.skip("Every task had read its input before that was lost.")
