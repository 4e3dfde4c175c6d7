import random
import re
from itertools import combinations

import numpy as np
import pytest

from aftertaste.llm import components, minhash, near_dedup, queries
from aftertaste.llm.arrays import mix64
from aftertaste.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    random_text,
    load_sample_texts,
    connected_components,
)
from tests.support import assert_same_rows, create_df, collect_rows


def brute_force_near_dedup(texts: dict[int, str | None], n_words: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(
            "[^\x20\x09-\x0d]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            " ".join(words[i : i + n_words])
            for i in range(max(len(words) - n_words + 1, bool(words)))
        }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    return [
        (i, len(shingles[i]), root, i == root)
        for i, root in connected_components(shingles, edges).items()
    ]


def test_super_minhash_matches_reference_without_early_stopping():
    set_sizes = np.array([1, 3, 0, 40, 200])
    n_slots = 24
    elements = (
        np.random.default_rng(1)
        .integers(1 << 63, size=set_sizes.sum())
        .astype(np.uint64)
    )
    expected = [[(1 << 64) - 1] * n_slots for _ in set_sizes]
    for set_index, element in zip(
        np.repeat(np.arange(len(set_sizes)), set_sizes), elements
    ):
        slots = list(range(n_slots))
        for rank, random_bits in enumerate(
            mix64(
                np.arange(1, 25, dtype=np.uint64) * minhash._GOLDEN_GAMMA + element
            ).tolist()
        ):
            swap_index = rank + ((random_bits >> 40) * (n_slots - rank) >> 24)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            expected[set_index][slots[rank]] = min(
                expected[set_index][slots[rank]], rank << 40 | random_bits % (1 << 40)
            )
    assert (
        minhash.super_minhash(elements, set_sizes, n_slots)
        == np.array(expected, np.uint64).astype(np.uint16)
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    elements = (
        np.random.default_rng(2).integers(1 << 63, size=(2000, 40)).astype(np.uint64)
    )
    overlapping_sets = elements[:, :30], elements[:, 10:]
    left, right = (
        minhash.super_minhash(sets.ravel(), np.full(2000, 30), 128)
        for sets in overlapping_sets
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005 and estimates.var() < 0.7 * 0.25 / 128


@pytest.mark.parametrize("crowd", [1000, 0], ids=["in tiles", "by rare shingles"])
def test_oversized_buckets_match_brute_force(
    spark, many_partitions, few_hot_keys, monkeypatch, crowd
):
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    monkeypatch.setattr(near_dedup, "PART_DOCUMENTS", 16)
    rng = random.Random(3)
    base_text = random_text(rng, 80)
    edit_chain = [random_text(rng, 80)]
    for _ in range(40):
        edit_chain.append(edited(rng, edit_chain[-1], 4))
    texts = (
        EDGE_CASE_TEXTS * 2
        + edit_chain
        + [edited(rng, base_text, rng.randint(2, 6)) for _ in range(150)]
        + [edit_chain[3].upper()] * 30
    )
    texts += [
        "a b c d e",
        "a b c d e f",
        "q r s t",
        "q r s t u",
        long_text := random_text(rng, 30_000),
        edited(rng, long_text, 900),
    ]
    rng.shuffle(texts)
    expected = brute_force_near_dedup(dict(enumerate(texts)), 2)
    assert 50 < sum(is_kept for *_, is_kept in expected) < len(texts) - 80
    assert_same_rows(
        find_near_duplicates(
            documents(spark, enumerate(texts)), SimilarityConfig(2)
        ).drop("text_hash"),
        expected,
    )


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    n_comparisons = spark.sparkContext.accumulator(0)
    original_verify = near_dedup._verify

    def verify_spy(tile, config):
        n_comparisons.add(sum(map(len, tile["partners"].to_pylist())) // 8)
        return original_verify(tile, config)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    rng = random.Random(6)
    template = random_text(rng, 140)
    texts = [f"{template} {random_text(rng, 30)}" for _ in range(1000)]
    # Add pairs just above the threshold, which rarely collide outside the template's LSH buckets, and template-heavy pages.
    texts += [
        " ".join(text.split()[:153]) + " " + random_text(rng, 17) for text in texts[:20]
    ]
    texts += [f"{template} {random_text(rng, n_words)}" for n_words in range(10, 25)]
    expected = brute_force_near_dedup(dict(enumerate(texts)), 2)
    assert sum(not is_kept for *_, is_kept in expected) >= 30
    assert_same_rows(
        find_near_duplicates(
            documents(spark, enumerate(texts)), SimilarityConfig(2)
        ).drop("text_hash"),
        expected,
    )
    assert n_comparisons.value < 15 * len(texts)


def test_keeps_one_row_per_group_and_all_unmatchable_rows(spark):
    text = random_text(random.Random(4), 200)
    rows = [(7, text), (7, text), (9, text + " more"), (None, text), (1, None), (2, "")]
    rows += [(3, "Two words"), (4, "two words"), (5, "one text"), (5, "and another")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == documents(spark, []).columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(7,), (None,), (1,), (2,), (3,), (5,), (5,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(find_near_duplicates(documents(spark, [])))


def test_sample_data_matches_brute_force(spark, small_dir):
    assert_same_rows(
        queries.near_duplicate_groups(spark, small_dir),
        brute_force_near_dedup(load_sample_texts(small_dir), 2),
    )


def test_connected_components_handles_long_paths_and_high_degree_nodes(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(components, "UNITED_AT_ONCE", 1)
    path = random.Random(5).sample(range(1000), 1000)
    edges = [*zip(path, path[1:]), *zip(range(1000, 1500), range(1001, 1501))]
    edges += [(99_999, i) for i in range(2000, 14_000)]
    result_df = components.connected_components(
        create_df(spark, components.EDGE_SCHEMA, [(max(e), min(e)) for e in edges])
    )
    expected = [(i, 0) for i in range(1, 1000)] + [(i, 1000) for i in range(1001, 1501)]
    assert_same_rows(
        result_df, expected + [(i, 2000) for i in [*range(2001, 14_000), 99_999]]
    )
