import random

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, edited, random_text
from tests.support import assert_same_rows, collect_rows


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    alphabets = {"aa": "abcdefgh", "bb": "stuvwxyz"}
    languages = [("aa", "bb")[i % 2] for i in range(90)]
    rows = [
        (i, random_text(rng, 300, alphabets[lang]), lang, "big" if i < 70 else None)
        for i, lang in enumerate(languages)
    ]
    rows += [(90, random_text(rng, 900, alphabets["bb"]), None, None), rows[80]]
    rows += [
        (100, None, "aa", "big"),
        (101, "123 !!", "aa", "big"),
        (102, rows[0][1].upper(), "aa", "big"),
    ]
    rows += [
        (103, edited(rng, rows[2][1], 2), "aa", "big"),
        (91, random_text(rng, 300, alphabets["aa"]), "aa", None),
    ]
    rows += [
        (91, random_text(rng, 300, alphabets["bb"]), "bb", None),
        (92, "stuv" * 100_000, None, None),
    ]
    docs_df, ids_by_stage = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == documents(spark, []).dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = sorted(
            doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id"))
        )
    inferred_lang_df = (
        spark.read.parquet(str(tmp_path / "language_id"))
        .where("doc_id IN (90, 92)")
        .select("lang")
    )
    assert collect_rows(inferred_lang_df) == [("bb",)] * 2
    assert ids_by_stage["language_id"] == sorted([*range(93), 80, 91, 102, 103])
    assert ids_by_stage["exact_dedup"] == sorted([*range(93), 91, 103])
    assert ids_by_stage["near_dedup"] == sorted([*range(93), 91])
    n_big_source = sum(doc_id < 70 for doc_id in ids_by_stage["source_mixing"])
    assert (
        45 <= n_big_source <= 55
        and ids_by_stage["source_mixing"][n_big_source:]
        == ids_by_stage["near_dedup"][70:]
    )
    assert set(ids_by_stage["packing"]) == set(ids_by_stage["source_mixing"])


@pytest.mark.parametrize(
    "sources", [["only"], ["a", "b", None]], ids=["one source", "even sources"]
)
def test_source_mixing_keeps_all_rows_when_sources_are_balanced(spark, sources):
    rng = random.Random(2)
    rows = [
        (i, random_text(rng, rng.randint(0, 40)), "aa", sources[i % len(sources)])
        for i in range(1000)
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, None, None, sources[0])])
    assert_same_rows(
        dict(corpus_pipeline.STAGES)["source_mixing"](spark, docs_df, ""),
        collect_rows(docs_df),
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_returns_no_rows(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
