"""Tests for task-level checkpoints, crash recovery, retries and compaction. Reviews, clients and failures are synthetic."""

import json
import subprocess
import sys
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from aftertaste.operators.labels import ANNOTATORS
from aftertaste.queries.labelling import label_with_crash_recovery
from aftertaste.queries.labelling_sql import LABELLED_REVIEWS, UNINTERRUPTED_RATINGS
from aftertaste.sources import journal
from tests.support import assert_same_rows, run_sql, table

KEY_COLUMNS = ["doc_id", "annotator", "text_hash", "pass_no"]


@pytest.fixture
def inside_a_task(monkeypatch):
    monkeypatch.setattr(
        journal.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )


def journal_entry_sizes(folder: Path) -> list[int]:
    lines = [
        line
        for file in sorted(folder.rglob("*.log"))
        for line in file.read_text().splitlines()
    ]
    return [size for line in lines if (size := len(json.loads(line[10:])["rows"]))]


def get_input_folders(df) -> set[str]:
    return {Path(file).parent.name for file in df.inputFiles()}


@pytest.mark.parametrize("calls_per_save", [5, 1])
def test_crash_recovery_bounds_repeated_calls_and_preserves_ratings(
    spark, awkward_dir, calls_per_save
):
    rows = label_with_crash_recovery(
        spark, awkward_dir, calls_per_save=calls_per_save
    ).collect()
    assert_same_rows(
        [row[:3] for row in rows], run_sql(UNINTERRUPTED_RATINGS, awkward_dir)[1]
    )
    counts, (n_interrupted,) = Counter((row.origin, row.n_calls) for row in rows), {
        row.n_interrupted for row in rows
    }
    assert counts.keys() - {("resumed", 2)} == {
        ("saved", 1),
        ("resumed", 1),
        ("missing", 1),
        ("missing", 2),
    }
    assert n_interrupted > 0 and counts["resumed", 2] <= calls_per_save * n_interrupted
    assert all((row.origin == "missing") == (row.rating is None) for row in rows)


def test_killed_task_is_retried_without_repeating_saved_calls(tmp_path):
    # The shared SparkSession does not retry tasks, so this test starts its own in a subprocess.
    subprocess.run(
        [sys.executable, "-m", "tests.killed_caller", tmp_path],
        cwd=Path(__file__).parents[1],
        check=True,
    )
