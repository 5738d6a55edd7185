"""The end-to-end batch job: runs setup, Bronze, Silver, Gold, validation and export in sequence.

Tasks exchange data only through persisted tables, and each outcome is recorded in the lake. An
interrupted job can therefore be resumed from its first unfinished task, even by another process.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from spendcells.operators.parallel import run_in_parallel
from spendcells.plans.bronze import CUSTOMERS_FEED, TRANSACTIONS_FEED, ingest_feed
from spendcells.plans.catalog import create_namespace, register_tables
from spendcells.plans.export import export_gold
from spendcells.plans.gate import validate
from spendcells.plans.gold import build_gold
from spendcells.plans.lake import Lake
from spendcells.plans.silver import build_silver
from spendcells.quality.expectations import DEFAULT_EXPECTATIONS, Expectations
from spendcells.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobConfig:
    """Configuration for the batch job. All outputs are written under ``root``.

    The inputs default to ``raw/customers.csv`` and ``raw/card_txns.csv`` under ``root``; each may be
    a file or a folder of files. ``multiline`` allows line breaks inside quoted values. ``strict``
    makes every check blocking. A new run skips the tasks before ``first_task``, for example to
    rerun validation and export after a merge. ``table_format`` must be a self-describing file
    format, such as 'parquet' or 'orc'.
    """

    root: str
    namespace: str = "spendcells"
    customers_path: str | None = None
    transactions_path: str | None = None
    multiline: bool = False
    expectations: Expectations = DEFAULT_EXPECTATIONS
    strict: bool = False
    single_file: bool = False
    first_task: str = "setup"
    table_format: str = "parquet"


class TaskOutcome(NamedTuple):
    """A task's final status in one attempt of a run: 'succeeded', 'failed' or 'skipped'."""

    run: int
    attempt: int
    task_no: int
    task: str
    status: str


def _run_setup(lake: Lake, config: JobConfig) -> None:
    for folder in (
        lake.tables_dir,
        lake.raw_dir,
        lake.export_dir,
        lake.checkpoint_dir,
        lake.temp_dir,
    ):
        files.make_folder(lake.spark, folder)
    create_namespace(lake, config.namespace)


def _run_bronze(lake: Lake, config: JobConfig) -> None:
    transactions_path = (
        config.transactions_path or f"{lake.raw_dir}/{TRANSACTIONS_FEED.file_name}"
    )
    customers_path = (
        config.customers_path or f"{lake.raw_dir}/{CUSTOMERS_FEED.file_name}"
    )
    run_in_parallel(
        lake.spark,
        lambda: ingest_feed(
            TRANSACTIONS_FEED,
            transactions_path,
            lake.bronze_transactions,
            config.multiline,
        ),
        lambda: ingest_feed(
            CUSTOMERS_FEED, customers_path, lake.bronze_customers, config.multiline
        ),
    )


def _run_validation(lake: Lake, config: JobConfig) -> None:
    validate(lake, config.expectations, config.strict)
    # Register after validation so that SQL users keep seeing the last validated run until this one passes.
    register_tables(lake, config.namespace)


TASKS: dict[str, Callable[[Lake, JobConfig], object]] = {
    "setup": _run_setup,
    "bronze": _run_bronze,
    "silver": lambda lake, config: build_silver(lake),
    "gold": lambda lake, config: build_gold(lake),
    "validation": _run_validation,
    "export": lambda lake, config: export_gold(lake, config.single_file),
}


def run_job(
    spark: SparkSession,
    config: JobConfig,
    resume: bool = False,
    on_written: Callable[[str], None] | None = None,
) -> list[TaskOutcome]:
    """Run the tasks in order and return their outcomes. On failure, skip the remaining tasks and re-raise.

    ``resume`` continues the latest run instead of starting a new one. ``on_written`` is called with
    a task's name after its data is written and before it is marked as succeeded.
    """
    lake = Lake(spark, config.root, config.table_format)
    with lake.lock():
        previous_outcomes = get_latest_outcomes(lake)
        run = max((outcome.run for outcome in previous_outcomes), default=0)
        if not (resume and previous_outcomes):
            run, previous_outcomes = run + 1, []
        attempt = max((outcome.attempt for outcome in previous_outcomes), default=0) + 1
        pending_tasks = _pending(previous_outcomes, config.first_task)

        for index, (task_no, task) in enumerate(pending_tasks):
            try:
                TASKS[task](lake, config)
                if on_written:
                    on_written(task)
            except Exception:
                _record(lake, TaskOutcome(run, attempt, task_no, task, "failed"))
                for skipped_task in pending_tasks[index + 1 :]:
                    _record(lake, TaskOutcome(run, attempt, *skipped_task, "skipped"))
                raise
            _record(lake, TaskOutcome(run, attempt, task_no, task, "succeeded"))
        return get_latest_outcomes(lake)


def get_latest_outcomes(lake: Lake) -> list[TaskOutcome]:
    """Return the last recorded outcome of each task in the lake's latest run, in task order."""
    entries = [
        name.split(".")
        for name in files.list_names(lake.spark, f"{lake.checkpoint_dir}/journal")
    ]
    outcomes = sorted(
        TaskOutcome(*map(int, entry[:3]), *entry[3:]) for entry in entries
    )
    latest_by_task = {
        outcome.task_no: outcome
        for outcome in outcomes
        if outcome.run == outcomes[-1].run
    }
    return [latest_by_task[task_no] for task_no in sorted(latest_by_task)]


def _pending(
    previous_outcomes: list[TaskOutcome], first_task: str
) -> list[tuple[int, str]]:
    """Return the number and name of each task still to run. A resumed run keeps its original first task."""
    numbered_tasks = list(enumerate(TASKS, 1))
    start_index = list(TASKS).index(
        previous_outcomes[0].task if previous_outcomes else first_task
    )
    succeeded_tasks = {
        outcome.task for outcome in previous_outcomes if outcome.status == "succeeded"
    }
    return [
        (task_no, task)
        for task_no, task in numbered_tasks[start_index:]
        if task not in succeeded_tasks
    ]


def _record(lake: Lake, outcome: TaskOutcome) -> None:
    log.info("run %d, attempt %d: task %d, %s, %s", *outcome)
    files.write_text(
        lake.spark, f"{lake.checkpoint_dir}/journal/{'.'.join(map(str, outcome))}"
    )
