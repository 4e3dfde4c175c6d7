"""Tests that the shared plan helpers match their naive equivalents and that queries produce scalable physical plans."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from aftertaste.operators.tallies import explode_token_counts
from aftertaste.plans import lookup, passes, vectors
from aftertaste.plans.joins import salted_join
from aftertaste.plans.lookup import Lookup
from aftertaste.plans.ranking import with_row_number
from aftertaste.plans.scratch import checkpoint, create_scratch_dir, get_shared_dir
from aftertaste.plans.shares import split_by_hash, union_all
from aftertaste.plans.sizing import cores
from aftertaste.queries import labelling, phrases, spelling, statistics, text
from aftertaste.session import estimate_initial_partitions
from tests.support import assert_same_rows, collect_column, create_df, collect_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("inline_entries", [100, 2, 0])
def test_lookup_preserves_order_duplicates_and_empty_arrays_at_any_size(
    spark, monkeypatch, inline_entries
):
    monkeypatch.setattr(lookup, "INLINE_ENTRIES", inline_entries)
    entries = [
        ("hot", "H", 900),
        ("the", None, 500),
        ('q"\\', "é\n", 2),
        ("", "empty", 1),
        ("rare", "R", 1),
    ]
    lookup_table = Lookup(
        create_df(spark, "k string, v string, n int", entries), "k", "v", frequency="n"
    )
    assert lookup_table.is_inline == (inline_entries == 100)
    key_lists = [
        ["hot", "rare", "the", "rare", "other"],
        [],
        None,
        ['q"\\', "", None],
        ["hot"],
    ]
    df = create_df(spark, "doc_id bigint, keys array<string>", enumerate(key_lists))
    expected = [["H", "R", None, "R", None], [], None, ["é\n", "empty", None], ["H"]]
    assert (
        collect_column(lookup_table.apply(df, F.col("keys"), "values"), "values")
        == expected
    )


def test_lookup_falls_back_to_join_for_entries_too_long_to_inline(spark):
    lookup_table = Lookup(
        create_df(spark, "k string, v string", [("a", "x" * 1000), ("b", "y")]),
        "k",
        "v",
    )
    df = create_df(spark, "doc_id bigint, keys array<string>", [(1, ["b", "a"])])
    assert not lookup_table.is_inline
    assert collect_column(
        lookup_table.apply(df, F.col("keys"), "values"), "values"
    ) == [["y", "x" * 1000]]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    skewed_df = spark.range(3000).withColumn(
        "key", F.expr("CASE WHEN id < 1000 THEN 0 WHEN id < 2990 THEN id % 50 END")
    )
    names_df = spark.range(40).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("name")
    )
    assert_same_rows(
        salted_join(skewed_df, names_df, ["key"], ["id"], how),
        collect_rows(skewed_df.join(names_df, "key", how)),
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), value) for value in rng.sample(range(10**6), 2000)
    ] + [("c", 1)]
    group_counts, expected = Counter(), []
    for group, value in sorted(rows, reverse=True):
        group_counts[group] += 1
        expected.append((group, value, group_counts[group]))
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    df = create_df(no_coalesce_session, "kind string, value int", rows)
    assert_same_rows(
        with_row_number(df, [F.desc("value")], "place", within=["kind"]), expected
    )
    expected_global = [
        (value, row_number)
        for row_number, value in enumerate(sorted(value for _, value in rows))
    ]
    assert_same_rows(
        with_row_number(df.select("value"), ["value"], "place", start=0),
        expected_global,
    )


def test_explode_token_counts_counts_tokens_per_row(spark):
    token_lists = [list("abacab"), list("ab"), [], list("zzz")]
    df = create_df(spark, "doc_id bigint, tokens array<string>", enumerate(token_lists))
    expected = [
        (doc_id, token, n)
        for doc_id, tokens in enumerate(token_lists)
        for token, n in Counter(tokens).items()
    ]
    assert_same_rows(
        explode_token_counts(df, F.col("tokens"), "token", "doc_id"), expected
    )


def test_split_by_hash_assigns_every_row_exactly_once(spark):
    df = spark.range(100).withColumn("key", F.nullif(F.col("id") % 7, F.lit(0)))
    assert_same_rows(union_all(split_by_hash(df, 3, "key")), collect_rows(df))


@pytest.mark.parametrize("merge_bytes", [1 << 20, 100])
def test_vector_sum_is_correct_with_and_without_chunking(
    spark, monkeypatch, merge_bytes
):
    monkeypatch.setattr(passes, "MERGE_BYTES", merge_bytes)
    total = passes.add_up(
        spark.range(1000),
        7,
        lambda batch, acc: np.add.at(acc, batch["id"].to_numpy() % 7, 1),
    )
    assert total.tolist() == np.bincount(np.arange(1000) % 7).tolist()


@pytest.mark.parametrize(
    ("query", "needed"),
    [(spelling.correct_typos, {"doc_id", "cleaned"})],
)
def test_large_lookup_checkpoints_only_required_columns(
    spark, small_dir, monkeypatch, query, needed
):
    checkpointed_columns = []
    monkeypatch.setattr(lookup, "INLINE_ENTRIES", 40)
    monkeypatch.setattr(
        lookup,
        "checkpoint",
        lambda df: checkpointed_columns.append(set(df.columns)) or checkpoint(df),
    )
    query(spark, small_dir)
    assert checkpointed_columns == [needed | {"_values", "_open", "_row"}]


def test_large_lookup_selects_hot_entries_without_frequencies(spark, monkeypatch):
    monkeypatch.setattr(lookup, "INLINE_ENTRIES", 90)
    assert (
        lookup._select_hot_entries(
            spark.range(100).withColumn("_weight", F.lit(1))
        ).count()
        == 90
    )


def test_vector_table_splits_by_size_regardless_of_key_range(spark, monkeypatch):
    vectors_df = spark.range(-50, 50).selectExpr(
        "id * 1000000000 AS key", "array(1D, double(id)) AS vector"
    )
    assert vectors.VectorTable.from_rows(vectors_df).tail is None
    monkeypatch.setattr(vectors, "HEAD_NUMBERS", 40)
    split_table = vectors.VectorTable.from_rows(vectors_df)
    keys_df = create_df(
        spark, "doc_id bigint, keys array<bigint>", [(0, [-50 * 10**9, 40 * 10**9])]
    )
    assert 10 < len(split_table.keys) <= 20 and collect_column(
        split_table.mean(keys_df, "keys", "mean"), "mean"
    ) == [[1, -5]]


def test_initial_shuffle_partitions_scale_with_input_size(spark):
    assert (
        estimate_initial_partitions(spark, 0) == cores(spark)
        and estimate_initial_partitions(spark, 100 << 40) == 409_600
    )


def test_checkpoints_and_scratch_dirs_use_shared_dir(spark):
    checkpoint(spark.range(3))
    assert (
        get_shared_dir(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_dir(spark, "test").startswith(get_shared_dir(spark))


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_core_count_uses_max_executors_with_dynamic_allocation():
    dynamic_conf = {
        "spark.dynamicAllocation.enabled": "true",
        "spark.dynamicAllocation.maxExecutors": "100",
    }
    idle_context = SimpleNamespace(defaultParallelism=2)
    assert (
        cores(
            SimpleNamespace(
                conf=dynamic_conf | {"spark.executor.cores": "4"},
                sparkContext=idle_context,
            )
        )
        == 400
    )


def test_responses_are_parsed_once_and_partially_aggregated_before_shuffle(
    spark, small_dir
):
    plan = get_executed_plan(labelling.consensus_labels(spark, small_dir))
    # One parse with the expected schema, plus a fallback for response bodies that do not match it.
    assert plan.count("from_json") == 2
    assert "partial_min" in plan
    assert "In(annotator, [alpha,beta])" in plan
    assert "ReadSchema: struct<doc_id:bigint,split:string>" in plan


@pytest.mark.parametrize(
    "query",
    [phrases.top_ngrams, statistics.top_words],
    ids=lambda query: query.__name__,
)
def test_top_k_queries_apply_partial_limit_before_shuffle(spark, small_dir, query):
    assert "row_number(), 20, Partial" in get_executed_plan(query(spark, small_dir))
