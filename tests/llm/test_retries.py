"""A task that dies halfway and is run again changes no result."""

from functools import partial
from itertools import islice

from pyspark import TaskContext

from hallscope.llm import queries
from hallscope.session import run_concurrently
from tests.llm.corpora import sort_rows

QUERIES_WITH_PYTHON_TASKS = [
    queries.simhash_components,
    queries.pitman_yor_scores,
    queries.suffix_array_repeats,
    queries.repeated_passages,
    queries.wavelet_shards,
    queries.balanced_packing,
    queries.embedding_duplicates,
    queries.bpe_round_trip,
]


def test_results_are_the_same_if_a_task_of_every_step_fails_once(
    spark, small_data, monkeypatch, tmp_path
):
    def rows_of(query) -> list[tuple]:
        return sort_rows(query(spark, small_data).collect())

    def run_all() -> list[list[tuple]]:
        return run_concurrently(
            spark, *(partial(rows_of, query) for query in QUERIES_WITH_PYTHON_TASKS)
        )

    undisturbed = run_all()
    frame_type = type(spark.range(0))
    map_in_arrow = frame_type.mapInArrow

    def failing_once(frame, work, schema):
        def run(batches):
            task = TaskContext.get()
            if task.partitionId() == task.attemptNumber() == 0:
                yield from islice(work(batches), 1)
                (tmp_path / f"stage-{task.stageId()}").touch()
                raise OSError("executor lost")
            yield from work(batches)

        return map_in_arrow(frame, run, schema)

    monkeypatch.setattr(frame_type, "mapInArrow", failing_once)
    for query, expected, retried in zip(
        QUERIES_WITH_PYTHON_TASKS, undisturbed, run_all()
    ):
        assert expected and retried == expected, query.__name__
    assert len(list(tmp_path.iterdir())) >= len(QUERIES_WITH_PYTHON_TASKS)
