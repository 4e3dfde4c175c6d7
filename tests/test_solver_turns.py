"""Tests that solver concurrency is capped to bound memory use, for example when five folds are fitted in parallel."""

import time

from aftertaste.plans import passes
from aftertaste.plans.sizing import cores
from aftertaste.plans.together import map_concurrently


def test_at_most_two_large_solvers_run_concurrently(spark):
    running_folds = set()

    def solve(fold: int) -> int:
        with passes.for_passes(
            spark.range(fold + 1), cores(spark) * passes.MIN_NUMBERS_PER_TASK
        ):
            running_folds.add(fold)
            time.sleep(0.5)
            n_running = len(running_folds)
            running_folds.remove(fold)
        return n_running

    assert max(map_concurrently(spark, solve, range(5))) <= 2


def test_aggregation_pass_runs_one_task_per_input_partition(spark):
    def count_tasks(batch, acc) -> None:
        acc[0] = 1

    n_tasks = 3 * cores(spark)
    assert (
        passes.add_up(spark.range(n_tasks, numPartitions=n_tasks), 1, count_tasks)
        == n_tasks
    )
