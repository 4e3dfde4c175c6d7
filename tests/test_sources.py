"""Tests for file sources and stored tables. The file contents are synthetic, and some lines are deliberately malformed."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aftertaste.jobs import ingestion
from aftertaste.jobs.workspace import Workspace
from aftertaste.sources import table as tables
from aftertaste.sources.catalog import Catalog
from aftertaste.sources.dictionary import read_dictionary_file
from aftertaste.sources.table import Table
from tests.support import assert_same_rows, create_df, collect_rows, table

DOC_SCHEMA = "doc_id bigint, text string"


def test_read_dictionary_file_skips_malformed_lines(spark, tmp_path):
    path = tmp_path / "terms.txt"
    path.write_text(
        "soup 5\nsoup 6000000000\nit's 2\n\"x 1\nice tea 4\nzero 0\nword\n 3\nlots many\n"
    )
    assert_same_rows(
        read_dictionary_file(spark, str(path)),
        [("soup", 6000000005), ("it's", 2), ('"x', 1)],
    )


def test_incremental_ingestion_loads_only_new_files(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    first_batch = [
        ("1_train.csv", 1, '1|"broken'),
        ("1_train.csv", 2, "2|fine;;"),
        ("1_train.csv", 3, "2|fine;;"),
    ]
    ingestion.ingest_lines(table(spark, "review_lines", first_batch), workspace)
    loaded_df = ingestion.ingest_lines(
        table(spark, "review_lines", [*first_batch, ("2_valid.csv", 1, "3|ok;")]),
        workspace,
    )
    assert_same_rows(
        loaded_df,
        [("1_train.csv", 2, "train", "fine")] * 2
        + [("2_valid.csv", 3, "valid", "ok;")],
    )
    assert_same_rows(
        workspace["quarantine"].read(), [("1_train.csv", '1|"broken', "bad_text")]
    )


def test_merge_delivery_is_idempotent(spark, tmp_path, small_dir):
    catalog = Catalog(spark, small_dir)
    workspace = Workspace(spark, str(tmp_path))
    ingestion.init_review_table(catalog["reviews"], workspace)
    expected = collect_rows(
        ingestion.merge_delivery(catalog["review_lines"], workspace).drop(
            "merge_action"
        )
    )
    assert_same_rows(
        ingestion.merge_delivery(catalog["review_lines"], workspace).drop(
            "merge_action"
        ),
        expected,
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    doc_table = Table(spark, str(tmp_path), DOC_SCHEMA, key=["doc_id"])
    assert not doc_table.exists() and doc_table.read().dtypes == [
        ("doc_id", "bigint"),
        ("text", "string"),
    ]
    doc_table.replace(create_df(spark, DOC_SCHEMA, [(1, "old")]))
    failing_df = spark.range(8).selectExpr(
        "id AS doc_id", "if(id = 5, raise_error('stopped'), 'new') AS text"
    )
    for write in (doc_table.add, doc_table.replace):
        with pytest.raises(PySparkException, match="stopped"):
            write(failing_df)
    assert_same_rows(doc_table.read(), [(1, "old")])
    doc_table.add(create_df(spark, DOC_SCHEMA, [(1, "new"), (2, "added")]))
    assert_same_rows(doc_table.read(), [(1, "new"), (2, "added")])


def test_upserts_read_the_same_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    doc_table = Table(spark, str(tmp_path), DOC_SCHEMA, key=["doc_id"])
    base_df = doc_table.replace(
        spark.range(5000).select(
            F.col("id").alias("doc_id"), F.md5(F.bin("id")).alias("text")
        )
    )
    doc_table.add(create_df(spark, DOC_SCHEMA, [(1, "first"), (-1, "added")]))
    doc_table.add(create_df(spark, DOC_SCHEMA, [(1, None)]))
    expected = (dict(collect_rows(base_df)) | {1: None, -1: "added"}).items()
    assert_same_rows(doc_table.read(), expected)
    monkeypatch.setattr(tables, "COMPACT_AFTER_WRITES", 2)
    monkeypatch.setattr(tables, "COMPACT_AFTER_SHARE", 0)
    doc_table.compact_if_due()
    assert all("snapshot" in path for path in doc_table.read().inputFiles())
    assert_same_rows(doc_table.read(), expected)


def test_compaction_merges_appends_and_preserves_tags(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER_WRITES", 3)
    doc_table = Table(spark, str(tmp_path), DOC_SCHEMA)
    rows = [(i // 2, "twice") for i in range(7)]
    for batch_id, row in enumerate(rows):
        doc_table.add(create_df(spark, DOC_SCHEMA, [row]), f"batch{batch_id}")
        doc_table.compact_if_due()
    assert len({path.rpartition("/")[0] for path in doc_table.read().inputFiles()}) == 1
    assert_same_rows(doc_table.read(), rows)
    assert doc_table.has("batch6") and not doc_table.has("1")
    # A compaction interrupted before writing its commit marker must not hide any rows.
    (tmp_path / "0000000099-merged-1").mkdir()
    assert_same_rows(doc_table.read(), rows)


def test_resources_start_empty_and_are_overwritten_on_publish(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "out"))
    assert workspace.published_entries().count() == 0
    assert Catalog(spark, str(tmp_path))["phrase_rules"].columns == [
        "pass_no",
        "ord",
        "phrase",
        "replacement",
    ]
    workspace.publish_protected_words(
        table(spark, "word_lists", [("old", "whitelist")])
    )
    workspace.publish_protected_words(
        table(spark, "word_lists", [("new", "blocklist"), ("a", "stopword")])
    )
    assert_same_rows(workspace.published_entries(), [("blocklist", 1, "new", None)])
    catalog = Catalog(
        spark,
        word_lists=table(
            spark, "word_lists", [("own", "blocklist"), ("the", "stopword")]
        ),
    )
    assert_same_rows(
        workspace.with_published(catalog)["word_lists"],
        [("new", "blocklist"), ("the", "stopword")],
    )
