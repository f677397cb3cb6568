"""Fault tolerance tests: jobs must recompute shuffle output after executor loss and return identical rows."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from tickerlake.llm import queries

JOBS = [
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.token_file_round_trip,
    queries.benchmark_contamination,
    queries.hilbert_shards,
    queries.near_duplicate_clusters,
    queries.quality_scores,
    queries.language_model_scores,
    queries.packed_pieces,
    queries.jaccard_components,
]


@contextmanager
def losing_shuffles(spark):
    """Unregister each new shuffle's map outputs once, and yield the list of affected shuffle IDs."""
    jvm_context = spark.sparkContext._jsc.sc()
    lost_shuffle_ids = []
    stop_event = Event()
    statuses = jvm_context.env().mapOutputTracker().shuffleStatuses()
    baseline_id = jvm_context.newShuffleId()

    def drop_map_outputs():
        while not stop_event.wait(0.001):
            for shuffle_id in map(int, statuses.keys().mkString(" ").split()):
                if (
                    shuffle_id > baseline_id
                    and shuffle_id not in lost_shuffle_ids
                    and (status := statuses.get(shuffle_id)).isDefined()
                ):
                    if status.get().numAvailableMapOutputs():
                        status.get().removeOutputsOnExecutor(
                            jvm_context.env().executorId()
                        )
                        lost_shuffle_ids.append(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield lost_shuffle_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, smallest_data_dir, job):
    expected = sorted(job(spark, smallest_data_dir).collect())
    with losing_shuffles(spark) as lost_shuffle_ids:
        # Retry because a job with a single short shuffle can finish before the background thread drops its output.
        for _ in range(5):
            assert sorted(job(spark, smallest_data_dir).collect()) == expected
            if lost_shuffle_ids:
                break
    assert lost_shuffle_ids
