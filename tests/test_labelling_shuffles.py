"""Tests that labelling avoids unnecessary shuffles of review text. The annotator calls are synthetic."""

import re
from aftertaste.operators.votes import fill_ratings
from tests.support import assert_same_rows, create_df, table

KEY_COLUMNS = ["doc_id", "annotator", "text_hash", "pass_no"]


def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def count_shuffles(df) -> int:
    return len(
        re.findall(r"\bExchange ", df._jdf.queryExecution().executedPlan().toString())
    )


def test_fill_ratings_matches_current_text_without_reshuffling_reviews(spark):
    session = without_broadcasts(spark)
    versions_df = create_df(
        session,
        "doc_id bigint, text_hash bigint",
        [(1, 10), (2, 20), (2, 21), (None, 10)],
    )
    reviews_df = (
        versions_df.groupBy("doc_id").max("text_hash").toDF("doc_id", "text_hash")
    )
    vote_rows = [(1, 10, "a", 1), (2, 20, "a", 0), (None, 10, "a", 1)]
    votes_df = create_df(
        session,
        "doc_id bigint, text_hash bigint, annotator string, rating int",
        vote_rows,
    )
    filled_df = fill_ratings(reviews_df, votes_df, ["a"], ["doc_id", "text_hash"])
    assert count_shuffles(filled_df) == 2
    assert_same_rows(filled_df, [(1, 10, 1), (2, 21, None), (None, 10, None)])
