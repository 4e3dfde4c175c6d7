import hashlib
import random
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from aftertaste.llm import queries, substring_dedup, suffix_sort
from aftertaste.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    random_text,
    load_sample_texts,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_id = {}
    results = []
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_id.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and first_doc_id[data[start : start + window]] < doc_id
            ):
                mask[start : start + window] = b"x" * window
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, masked in zip(data, mask) if not masked),
            )
        )
    return results


@pytest.mark.parametrize(
    "bases", [suffix_sort.BASES, (1, *suffix_sort.BASES)], ids=["sound", "colliding"]
)
def test_sorts_suffixes_in_byte_order(monkeypatch, bases):
    monkeypatch.setattr(suffix_sort, "BASES", bases)
    rng = np.random.default_rng(1)
    sizes = np.array([2, 700, 3, 33, 64])
    data = rng.choice(np.array([0, 97, 255], np.uint8), 1000)
    starts = rng.integers(950, size=sizes.sum())
    depths = np.repeat([50, 7, 1, 16, 3], sizes)
    groups = np.repeat(np.arange(5), sizes)
    order, run_starts = suffix_sort.sort_suffixes(data, starts, depths, sizes)
    keys = [(groups[i], data[starts[i] :][: depths[i]].tobytes()) for i in order]
    assert keys == sorted(keys) and sorted(order) == list(range(len(order)))
    assert [keys[run_start] for run_start in run_starts] == sorted(set(keys))


@pytest.mark.parametrize("window, crowd", [(50, 4096), (50, 20), (9, 20)])
def test_duplicates_and_edge_cases_match_brute_force(
    spark, many_partitions, monkeypatch, window, crowd
):
    for name, value in {
        "CROWD": crowd,
        "FAN_IN": 4,
        "ANCHOR_BUCKET_BYTES": 50_000,
        "SORT_BUCKET_BYTES": 9000,
    }.items():
        monkeypatch.setattr(substring_dedup, name, value)
    rng = random.Random(2)
    passage = random_text(rng, 60)
    base_text = random_text(rng, 300, "aéb語")
    long_text = random_text(rng, 25_000)
    texts = EDGE_CASE_TEXTS * 2 + [
        long_text,
        long_text[1:],
        "ab" * 200,
        "ba" * 90,
        passage[:49],
        passage[:50],
        passage[:51],
    ]
    texts += [
        random_text(rng, 9) + passage[rng.randrange(30) :] + random_text(rng, 9)
        for _ in range(120)
    ]
    texts += [edited(rng, base_text, 25) for _ in range(15)]
    texts += ["".join(rng.choices("a\0", [20, 1], k=150)) for _ in range(25)]
    rng.shuffle(texts)
    same_id_text = random_text(rng, 30)
    rows = [
        *enumerate(texts, -5),
        (None, passage),
        (1 << 40, same_id_text + same_id_text),
        (1 << 40, same_id_text + passage),
        (0, texts[5]),
    ]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows), window),
        brute_force_substring_dedup(rows, window),
    )


def test_window_shared_by_all_tasks_does_not_skew_buckets(spark, monkeypatch):
    def spy_in_buckets(bucketed_df, func):
        bucket_sizes_df = (
            bucketed_df.where("bucket >= 0")
            .groupBy("bucket")
            .agg(F.sum(F.length("records")))
        )
        max_bucket_sizes.append(
            max((size for _, size in collect_rows(bucket_sizes_df)), default=0)
        )
        return original_in_buckets(bucketed_df, func)

    max_bucket_sizes = []
    original_in_buckets = substring_dedup._in_buckets
    window = random_text(random.Random(3), 20)[:50].encode()
    for name, value in {
        "CROWD": 20,
        "FAN_IN": 4,
        "SORT_BUCKET_BYTES": 10,
        "_in_buckets": spy_in_buckets,
    }.items():
        monkeypatch.setattr(substring_dedup, name, value)
    regions_df = spark.range(48, numPartitions=48).select(
        "id", F.lit(0), F.lit(0), F.lit(window)
    )
    regions_df = regions_df.toDF("doc_id", "variant", "start", "content")
    layout = replace(substring_dedup._Layout.of(regions_df, 50), n_bytes=1 << 20)
    spans_df = substring_dedup._spans_by_document(
        substring_dedup._find_duplicate_windows(regions_df, layout), 49
    )
    assert_same_rows(spans_df.select("doc_id"), zip(range(1, 48)))
    assert max(max_bucket_sizes) <= 10 * layout.filled_stretch.itemsize


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_input_without_full_window_is_unchanged(spark, rows):
    assert_same_rows(
        collect_rows(remove_duplicate_substrings(documents(spark, rows))),
        brute_force_substring_dedup(rows, 50),
    )


def test_sample_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_substring_dedup(
            list(load_sample_texts(small_dir).items()), 50
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)
