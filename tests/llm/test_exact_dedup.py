import random
from collections import defaultdict

import pytest

from aftertaste.llm import queries, queries_sql
from aftertaste.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, run_sql
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_duplicate_groups_are_complete_across_partition_boundaries(
    spark, many_partitions, keep, choose
):
    rng = random.Random(1)
    common_prefix = "the same long opening " * 5
    texts = EDGE_CASE_TEXTS * 2 + ["Hot copy", "hot COPY"] * 150 + ["É", "é", "x\0"]
    texts += [common_prefix + random_text(rng, 1, "ab") for _ in range(300)]
    rng.shuffle(texts)
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(doc_id)
    expected = [
        (doc_id, choose(ids), len(ids), doc_id == choose(ids))
        for ids in groups.values()
        for doc_id in ids
    ]
    assert_same_rows(
        find_exact_duplicates(documents(spark, enumerate(texts)), keep).drop(
            "text_hash", "digest"
        ),
        expected,
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_deduplicates_identical_rows_and_rows_with_null_ids(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("tiny_broadcasts")
    df = documents(
        spark,
        [
            (2, "A"),
            (2, "A"),
            (None, "a"),
            (None, "b"),
            (None, "b"),
            (2, "c"),
            (5, None),
            (4, ""),
        ],
    )
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, "A"), (None, "b"), (2, "c"), (4, "")],
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(find_exact_duplicates(documents(spark, [])))


def test_sample_data_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries_sql.EXACT_DUPLICATES, medium_dir, "documents")
    assert_same_rows(queries.exact_duplicates(spark, medium_dir), expected)
