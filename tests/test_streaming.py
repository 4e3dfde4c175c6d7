"""Tests that streaming jobs handle mid-batch failures and late data. The annotator calls and input lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from aftertaste.sources import table as tables
from aftertaste.streaming.feed import read_input_stream, backfill
from aftertaste.streaming.labelling import AnnotatorHealthJob, LabelJob, VoteJob
from aftertaste.streaming.reviews import ReviewIngestJob, TermCountJob
from tests.awkward_rows import make_response_body
from tests.support import assert_same_rows, table


def make_call_row(
    call_id: int, annotator: str, day: int, reply: str, status: int = 200
) -> tuple:
    return (
        call_id,
        1,
        annotator,
        datetime(2025, 1, day),
        status,
        make_response_body(reply),
    )


def deliver_and_run(job, **rows_by_table):
    """Append the rows to the job's input directories and run it until all available data is processed."""
    input_dirs = {name: f"{job.folder}/{name}" for name in rows_by_table}
    for name, rows in rows_by_table.items():
        table(job.spark, name, rows).write.mode("append").parquet(input_dirs[name])
    job.start(
        *(read_input_stream(job.spark, path, name) for name, path in input_dirs.items())
    ).awaitTermination()


def test_late_arriving_earlier_call_replaces_vote(spark, tmp_path):
    job = VoteJob(spark, str(tmp_path))
    deliver_and_run(job, annotator_calls=[make_call_row(5, "alpha", 5, "1")])
    deliver_and_run(
        job,
        annotator_calls=[
            make_call_row(9, "alpha", 2, "-1"),
            make_call_row(1, "alpha", 1, "0", 500),
            make_call_row(2, "alpha", 9, "0"),
        ],
    )
    assert_same_rows(job.read().drop("called_at"), [(1, "alpha", -1, 9)])


def test_override_applies_only_after_annotators_disagree(spark, tmp_path):
    job = LabelJob(spark, str(tmp_path))
    deliver_and_run(
        job, annotator_calls=[], label_overrides=[(1, 0, datetime(2025, 1, 1))]
    )
    assert_same_rows(job.read(), [])
    deliver_and_run(
        job, annotator_calls=[make_call_row(1, "alpha", 2, "1")], label_overrides=[]
    )
    assert_same_rows(job.read(), [(1, "single", 1)])
    deliver_and_run(
        job, annotator_calls=[make_call_row(2, "beta", 2, "-1")], label_overrides=[]
    )
    assert_same_rows(job.read(), [(1, "decided", 0)])


@pytest.mark.parametrize("stored_first", [False, True])
def test_interrupted_batch_is_counted_exactly_once(spark, tmp_path, stored_first):
    class FailingJob(AnnotatorHealthJob):
        def store(self, batch_df, batch_id):
            if stored_first:
                super().store(batch_df, batch_id)
            raise InterruptedError

    with pytest.raises(StreamingQueryException):
        deliver_and_run(
            FailingJob(spark, str(tmp_path)),
            annotator_calls=[
                make_call_row(1, "alpha", 1, "1"),
                make_call_row(2, "alpha", 1, "?"),
            ],
        )
    job = AnnotatorHealthJob(spark, str(tmp_path))
    deliver_and_run(
        job,
        annotator_calls=[
            make_call_row(1, "alpha", 1, "1"),
            make_call_row(3, "alpha", 1, "1", 429),
        ],
    )
    assert_same_rows(job.read().drop("call_day"), [("alpha", 3, 1, 0, 1, 1, 1 / 3)])


def test_term_counts_are_preserved_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER_WRITES", 2)
    job = TermCountJob(spark, str(tmp_path))
    for doc_id, target in enumerate([0, 1, None]):
        deliver_and_run(job, reviews=[(doc_id, "Soup, soup", "train", target)])
    assert any("snapshot" in path for path in job.read().inputFiles())
    assert_same_rows(job.read(), [("soup", 6, 3, 2, 2)])


def test_malformed_lines_are_quarantined_with_file_and_line_number(spark, tmp_path):
    job = ReviewIngestJob(spark, str(tmp_path))
    lines = [
        ("2_valid.csv", 1, "7|"),
        ("1_train.csv", 9, "7|older"),
        ("1_train.csv", 3, "no separator"),
    ]
    reviews_df = backfill(job, 2, review_lines=table(spark, "review_lines", lines))
    assert_same_rows(reviews_df, [(7, "2_valid.csv", "valid", None, 2, 1)])
    assert_same_rows(
        job.quarantine.read(), [("1_train.csv", 3, "no separator", "no_separator")]
    )
