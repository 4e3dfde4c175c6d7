import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aftertaste.llm import queries
from aftertaste.llm.packing import (
    assemble_sequences,
    cut_pieces,
    fill_windows,
    pack_pieces,
    packing_manifest,
)
from aftertaste.llm.token_counts import fit_budget, tokens_in_prefix, with_prefix_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_encoder,
    random_text,
    load_sample_texts,
)
from tests.support import assert_same_rows, create_df, collect_rows


def assert_packed_without_gaps(pieces, capacity: int) -> int:
    """Assert that pieces are packed contiguously within `capacity` and return the number of sequences."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_prefix_token_counts_match_reference_encoder(spark):
    rng = random.Random(1)
    encode = load_reference_encoder()
    fragments = [
        *"   \n\n\t'..-=aeht1é語🙂\u088f\u00a0\u2003\x85\x1f",
        "re",
        "ll",
        "ve",
    ]
    fragments += ["the", "ing", "----", "<|endoftext|>"]
    texts = [text[:200] if text else text for text in EDGE_CASE_TEXTS] + [
        "-" * 150,
        " " * 70 + "x",
        "\n" * 9 + "x",
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    for row in with_prefix_table(documents(spark, enumerate(texts))).collect():
        text = row.text or ""
        counts = np.frombuffer(row.prefix_table, np.int8).cumsum().tolist()
        assert counts == [
            len(encode(text[:stop])) for stop in range(1, len(text) + 1)
        ], repr(text)


def test_stored_prefix_tables_support_budget_and_truncation_queries(spark, tmp_path):
    encode = load_reference_encoder()
    texts = [None, "", "internationalization is understandable", "a b c d e f g"]
    with_prefix_table(
        documents(spark, [(None, text) for text in texts * 2])
    ).write.parquet(str(tmp_path / "tables"))
    stored_df = spark.read.parquet(str(tmp_path / "tables"))
    results = stored_df.select(
        "text",
        fit_budget("prefix_table", 2),
        tokens_in_prefix("prefix_table", F.lit(9)),
    ).collect()
    assert len(results) == 8
    for text, budget_fit, n_prefix_tokens in results:
        text = text or ""
        max_prefix_length = max(
            stop for stop in range(len(text) + 1) if len(encode(text[:stop])) <= 2
        )
        assert budget_fit == (
            len(encode(text)),
            max_prefix_length,
            len(encode(text[:max_prefix_length])),
        )
        assert n_prefix_tokens == len(encode(text[:9]))


def test_long_texts_are_counted_without_truncation(spark):
    texts = [random_text(random.Random(2), 40_000), "ab" * 50_000]
    prefix_tables_df = with_prefix_table(documents(spark, enumerate(texts)))
    counts_df = prefix_tables_df.select(
        "doc_id", fit_budget("prefix_table", 0).n_tokens
    )
    assert sorted(collect_rows(counts_df)) == [
        (doc_id, len(load_reference_encoder()(text)))
        for doc_id, text in enumerate(texts)
    ]


def test_sample_counts_match_reference_encoder(spark, small_dir):
    encode = load_reference_encoder()
    expected = [
        (i, len(t.encode()), n := len(encode(t)), n > 512)
        for i, t in load_sample_texts(small_dir).items()
    ]
    assert sorted(
        row[:4] for row in collect_rows(queries.token_counts(spark, small_dir))
    ) == sorted(expected)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_prefix_table(
            documents(spark, []),
            tokenizer_path=f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        )


def test_each_window_minimizes_slack_given_its_longest_piece():
    rng = random.Random(3)
    for _ in range(100):
        remaining = Counter(rng.choices(range(1, 31), k=11))
        for pattern, n_windows in fill_windows(dict(remaining), 30):
            longest, *others = sorted(remaining.elements(), reverse=True)
            sums = (
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            )
            assert sum(pattern.elements()) == max(
                total for total in sums if total <= 30
            )
            for _ in range(n_windows):
                assert pattern <= remaining
                remaining -= pattern
        assert not remaining


@pytest.mark.parametrize("n_words", [(1, 60), (12, 15)], ids=["mixed", "half a window"])
def test_sequences_unpack_to_original_documents(spark, many_partitions, n_words):
    rng = random.Random(4)
    encode = load_reference_encoder()
    rows = [
        *enumerate(
            EDGE_CASE_TEXTS
            + [random_text(rng, rng.randint(*n_words)) for _ in range(200)]
        ),
        (None, "no id"),
        (3, "x"),
    ]
    packed_df = pack_pieces(
        cut_pieces(documents(spark, rows), 64).withColumn("offset", F.lit("extra")), 64
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 64, 7).collect()
    }
    assert assert_packed_without_gaps(pieces, 64) == len(sequences)
    unpacked = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        unpacked[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
        n_tokens = sequences[piece.sequence_id].n_tokens
        assert (
            len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 64)
            and (ids[n_tokens:] == 7).all()
        )
    assert unpacked == {
        doc_id: [*encode(text), 0] * rows.count((doc_id, text)) for doc_id, text in rows
    }


def test_sample_is_packed_with_little_padding(spark, medium_dir):
    encode = load_reference_encoder()
    pieces = queries.packed_sequences(spark, medium_dir).collect()
    ids_by_doc = {
        doc_id: np.array([*encode(text), 0], "<u4")
        for doc_id, text in load_sample_texts(medium_dir).items()
    }
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
    n_tokens = sum(map(len, ids_by_doc.values()))
    assert (
        sum(piece.length for piece in pieces)
        == n_tokens
        > 0.99 * 1024 * assert_packed_without_gaps(pieces, 1024)
    )


@pytest.mark.parametrize(
    "lengths", [(513, 513), (600, 600), (520, 899), (990, 1023)], ids=str
)
def test_splits_pieces_to_fill_excess_slack(spark, lengths):
    rng = random.Random(5)
    sizes = {doc_id: rng.randint(*lengths) for doc_id in range(1000)}
    rows = [(doc_id, 0, size) for doc_id, size in sizes.items()]
    pieces = pack_pieces(
        create_df(spark, "doc_id long, start long, length long", rows)
    ).collect()
    packed_lengths = Counter()
    assert sum(sizes.values()) >= 0.99 * 1024 * assert_packed_without_gaps(pieces, 1024)
    for piece in sorted(pieces):
        assert piece.start == packed_lengths[piece.doc_id] and piece.length > 0
        packed_lengths[piece.doc_id] += piece.length
    assert (
        packed_lengths == sizes
        and sum(piece.length == sizes[piece.doc_id] for piece in pieces) > 500
    )


def test_manifest_checksums_match_split_pieces_with_duplicate_doc_ids(
    spark, few_hot_keys
):
    rng = random.Random(6)
    encode = load_reference_encoder()
    rows = [
        (rng.choice([None, *range(20)]), random_text(rng, 13)) for _ in range(40)
    ] * 2
    pieces = packing_manifest(documents(spark, rows), 64).collect()
    n_tokens = sum(len(encode(text)) + 1 for _, text in rows)
    assert len(pieces) > len(rows) and sum(piece.length for piece in pieces) == n_tokens
    assert assert_packed_without_gaps(pieces, 64) == -(-n_tokens // 64)
    for piece in pieces:
        candidates = (
            np.array([*encode(text), 0], "<u4")
            for doc_id, text in rows
            if doc_id == piece.doc_id
        )
        assert piece.ids_crc32 in {
            zlib.crc32(ids[piece.start :][: piece.length]) for ids in candidates
        }


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    rows = [
        (sequence_id, 0, 0, length, bytes(4 * length))
        for sequence_id, length in enumerate([16, 17])
    ]
    packed_df = create_df(
        spark,
        "sequence_id long, offset long, doc_id long, length long, ids binary",
        rows,
    )
    assert_same_rows(
        assemble_sequences(packed_df, 64).select(F.length("ids")),
        [(4 * 16,), (4 * 64,)],
    )


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="1 to 8"):
        pack_pieces(
            create_df(spark, "doc_id long, start long, length long", [(1, 0, 9)]), 8
        )


def test_empty_input_returns_no_rows(spark):
    assert not pack_pieces(cut_pieces(documents(spark, []))).collect()
    assert not with_prefix_table(documents(spark, [])).collect()
