import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from aftertaste.llm import queries
from aftertaste.llm.mixing import MixConfig, count_words, mix_sources, source_weights
from tests.llm.corpus import ascii_words, documents, read_rows
from tests.support import assert_same_rows, create_df, collect_rows

TOKEN_COUNTS = np.array([900_000, 90_000, 9000, 1000])


def compute_weights(spark, **config_kwargs) -> np.ndarray:
    totals_df = create_df(
        spark, "n_tokens long", [(n,) for n in [*TOKEN_COUNTS.tolist(), 0]]
    )
    _, exponents, weights, _ = zip(
        *sorted(
            collect_rows(source_weights(totals_df, MixConfig(1.0, **config_kwargs))),
            reverse=True,
        )
    )
    assert weights == pytest.approx(
        TOKEN_COUNTS ** exponents[0] / (TOKEN_COUNTS ** exponents[0]).sum()
    )
    return np.array(weights)


def test_exponent_reaches_target_entropy_unless_capped_by_max_epochs(spark):
    uncapped_weights = compute_weights(spark, target_entropy=0.8, max_epochs=1000)
    assert -(uncapped_weights * np.log(uncapped_weights)).sum() == pytest.approx(
        0.8 * np.log(4), abs=1e-5
    )
    assert (
        3.9999
        < (
            compute_weights(spark, target_entropy=0.8, max_epochs=4)
            * TOKEN_COUNTS.sum()
            / TOKEN_COUNTS
        ).max()
        <= 4
    )
    assert compute_weights(spark, target_entropy=0.1, max_epochs=4) == pytest.approx(
        TOKEN_COUNTS / TOKEN_COUNTS.sum()
    )


def test_quotas_are_met_within_one_document_regardless_of_query_plan(spark, request):
    rng = random.Random(1)
    sources = ["hot"] * 3000 + ["middle"] * 500 + [None] * 120
    rows = [(i, source, rng.randint(1, 50)) for i, source in enumerate(sources)]
    df = create_df(spark, "doc_id long, source string, n long", rows)
    sampled_rows = mix_sources(df, "n").collect()
    for source in set(sources):
        source_rows = [row for row in sampled_rows if row.source == source]
        assert (
            -1
            <= source_rows[0].weight * sum(n for *_, n in rows)
            - sum(row.n for row in source_rows)
            <= 50
        )
        copies_by_id = Counter(row.doc_id for row in source_rows)
        copy_counts = {copies_by_id[i] for i, name, _ in rows if name == source}
        assert (
            max(copy_counts) - min(copy_counts) <= 1
            and max(copy_counts) <= 4
            and (min(copy_counts) == 0) == (source == "hot")
        )
        assert (
            all(0 <= row.position <= 1 for row in source_rows)
            and 0.3 < np.mean([row.position for row in source_rows]) < 0.7
        )
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    request.getfixturevalue("tiny_broadcasts")
    assert_same_rows(mix_sources(df.repartition(5), "n"), map(tuple, sampled_rows))


def test_edge_case_rows_are_sampled_normally(spark):
    rows = [
        (1, None, None, "a"),
        (2, "", None, "a"),
        (None, "w " * 100_000, None, "a"),
        *[(3, "x y", None, "a")] * 2,
    ]
    df = documents(spark, [*rows, (4, "", None, "wordless")]).withColumnRenamed(
        "lang", "weight"
    )
    mixed_df = mix_sources(df, count_words("text"), MixConfig(budget_share=2))
    assert mixed_df.columns == [*df.columns, "epoch", "exponent", "position"]
    expected = [(row[0], epoch, 1.0) for row in rows for epoch in (0, 1)]
    assert_same_rows(mixed_df.select("doc_id", "epoch", "weight"), expected)


def test_empty_input_returns_no_rows_and_infeasible_budget_raises(spark):
    assert not mix_sources(documents(spark, []), count_words("text")).collect()
    with pytest.raises(ValueError, match="budget"):
        mix_sources(
            documents(spark, []), count_words("text"), MixConfig(budget_share=5)
        )


def test_sample_data_mix_fills_token_budget(spark, medium_dir):
    n_words = sum(
        n
        for (n,) in collect_rows(
            queries.read_documents(spark, medium_dir).select(count_words("text"))
        )
    )
    sampled_rows = queries.source_mix(spark, medium_dir).collect()
    assert (
        1.4 * n_words < sum(row.n_tokens for row in sampled_rows) <= 1.5 * n_words
        and 0.5 < sampled_rows[0].exponent < 0.9
    )


@pytest.mark.parametrize(
    "tokens",
    [[700], [500] * 3, [1000, 1050, 970]],
    ids=["single", "even", "nearly even"],
)
def test_balanced_sources_are_fully_included_with_single_epoch(spark, tokens):
    quotas_df = source_weights(
        create_df(spark, "n_tokens long", zip(tokens)),
        MixConfig(max_epochs=1, least_share=0.5),
    )
    assert_same_rows(quotas_df.select("quota"), zip(tokens))


def test_derived_budget_is_maximum_allowed_by_weights_and_max_epochs(spark):
    totals_df = create_df(spark, "n_tokens long", zip([600_000, 300_000, 100_000]))
    tokens, _, weights, quotas = np.array(
        collect_rows(source_weights(totals_df, MixConfig(gap_share=0.5, max_epochs=2)))
    ).T
    assert (quotas / tokens).max() == 2 and quotas / quotas.sum() == pytest.approx(
        weights, abs=1e-5
    )
    min_budget_df = source_weights(
        totals_df, MixConfig(target_entropy=1, max_epochs=1, least_share=0.9)
    )
    assert sum(row.quota for row in min_budget_df.collect()) == pytest.approx(
        900_000, abs=2
    )


def spark_xxhash64(*fields: bytes | int | None) -> int:
    """Reproduce Spark's xxhash64 for binary and long fields."""
    state = 42
    for field in (field for field in fields if field is not None):
        data = (
            field
            if isinstance(field, bytes)
            else field.to_bytes(8, "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def test_sample_data_with_edge_cases_matches_reference_mixer(spark, odd_dir):
    tokens_by_source = defaultdict(dict)
    seed = bytes(4)
    expected = []
    for row in read_rows(odd_dir):
        tokens_by_source[row["source"]][row["doc_id"]] = len(ascii_words(row["text"]))
    totals = np.array(
        [sum(doc_tokens.values()) for doc_tokens in tokens_by_source.values()]
    )

    def weights(exponent: float) -> np.ndarray:
        return totals**exponent / (totals**exponent).sum()

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log(weights(exponent))).sum()

    low = 0.0
    high = 1.0
    target_entropy = (entropy(1) + entropy(0)) / 2
    for _ in range(24):
        mid = (low + high) / 2
        too_uniform = (
            entropy(mid) >= target_entropy
            or (weights(mid) / weights(1)).max() > 4 / 1.5
        )
        low, high = (mid, high) if too_uniform else (low, mid)
    exponent = low if (weights(low) / weights(1)).max() <= 4 / 1.5 else high

    for (source, doc_tokens), weight in zip(
        tokens_by_source.items(), weights(exponent).tolist()
    ):
        source_bytes, n_blocks = None if source is None else source.encode(), math.ceil(
            math.sqrt(len(doc_tokens))
        )
        doc_hashes, remaining_quota = {
            doc_id: spark_xxhash64(seed, doc_id) for doc_id in doc_tokens
        }, round(weight * 1.5 * totals.sum())
        block_hashes = {
            (epoch, i): spark_xxhash64(
                seed, source_bytes, epoch, doc_hashes[i] % n_blocks
            )
            for epoch in range(4)
            for i in doc_tokens
        }
        for epoch, doc_id in sorted(
            block_hashes,
            key=lambda epoch_doc: (
                epoch_doc[0],
                block_hashes[epoch_doc],
                doc_hashes[epoch_doc[1]],
            ),
        ):
            if (remaining_quota := remaining_quota - doc_tokens[doc_id]) >= 0:
                expected.append((doc_id, epoch, weight, exponent))
    assert exponent < 0.95 and np.abs(weights(exponent) / weights(1) - 1).max() > 0.1
    assert_same_rows(
        queries.source_mix(spark, odd_dir).select(
            "doc_id", "epoch", "weight", "exponent"
        ),
        expected,
    )
