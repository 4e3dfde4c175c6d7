"""Tests comparing vectorization with a broadcast vocabulary to the join used for larger vocabularies."""

import pytest

from aftertaste.ml.stages import TermVectorizer
from aftertaste.operators import term_weights
from aftertaste.operators.term_weights import with_terms
from aftertaste.plans import lookup
from tests.support import assert_same_rows, collect_rows, texts


@pytest.mark.parametrize("n_training", [0, 3])
def test_broadcast_vocabulary_matches_join_without_checkpointing_reviews(
    spark, monkeypatch, n_training
):
    monkeypatch.setattr(lookup, "INLINE_ENTRIES", 2)
    reviews_df = with_terms(
        texts(spark, "zz bb zz éé", "bb 𐐨𐐨 ａａ", None, "", "aa zz 𐐩𐐩 ａａ", "unseen")
    )
    train_df = reviews_df.where(f"doc_id < {n_training}")
    with monkeypatch.context() as patch:
        patch.delattr(lookup, "checkpoint")
        model = TermVectorizer().fit(train_df)
        broadcast_df = model.transform(reviews_df)
        assert not model.worth_storing
    monkeypatch.setattr(term_weights, "BROADCAST_BYTES", -1)
    joined_df = TermVectorizer().fit(train_df).transform(reviews_df)
    assert broadcast_df.dtypes == joined_df.dtypes
    assert_same_rows(broadcast_df, collect_rows(joined_df), tolerance=0)
