"""Tests for labelling clients, retries, resuming and merging. The reviews, clients and responses are synthetic."""

from datetime import datetime

import pytest
from aftertaste.operators import labels
from aftertaste.operators.normalize import clean_and_count_words
from aftertaste.operators.spelling import Corrector, find_corrections
from aftertaste.queries.labelling_sql import LABELLED_REVIEWS
from tests.support import (
    assert_same_rows,
    collect_column,
    create_df,
    collect_rows,
    table,
    texts,
)

RATING_MATRIX_SCHEMA = "doc_id bigint, rating_alpha int, rating_beta int"


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


class SpyPanel:
    """Record the requests sent to a panel and interrupt the run after `max_passes` passes."""

    def __init__(self, panel, max_passes: int = 1000):
        self.names, self.requests = panel.names, []
        self._panel, self._patience = panel, max_passes

    def ask(self, requests, journal):
        if self._patience == 0:
            raise InterruptedError
        self._patience -= 1
        self.requests += collect_rows(requests.select("doc_id", "annotator", "pass_no"))
        return self._panel.ask(requests, journal)


def test_votes_resolve_to_binary_targets(spark):
    votes = [
        (1, 1),
        (-1, -1),
        (0, 0),
        (1, -1),
        (1, None),
        (None, 1),
        (None, None),
        (1, 0),
        (10, 10),
    ]
    ratings_df = create_df(
        spark,
        RATING_MATRIX_SCHEMA,
        ((doc_id, *pair) for doc_id, pair in enumerate(votes)),
    )
    resolved_df = labels.resolve_labels(
        ratings_df, table(spark, "label_overrides", [(3, -1, day(1)), (0, -1, day(1))])
    )
    assert collect_column(resolved_df, "agreement_score") == [1, 1, 1, 2, 1, 1, 0, 2, 1]
    assert_same_rows(
        labels.binarize(resolved_df).select("doc_id", "target"),
        [(0, 1), (1, 0), (3, 0), (4, 1)],
    )
    assert collect_column(
        labels.binarize(resolved_df, keep_unlabelled=True), "doc_id"
    ) == [0, 1, 3, 4, 5, 6, 7]
