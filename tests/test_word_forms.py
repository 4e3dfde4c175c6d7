"""Tests for normalisation with too many word replacements to inline in the plan, forced by lowering the limits."""

from aftertaste.operators import normalize
from aftertaste.operators.resources import Resources
from aftertaste.plans import lookup
from aftertaste.sources.catalog import Catalog
from tests.support import assert_same_rows, collect_rows


def test_replacements_over_inline_limit_give_same_output_without_checkpointing_reviews(
    spark, awkward_dir, monkeypatch
):
    catalog = Catalog(spark, awkward_dir)
    reviews_df = catalog["reviews"].select("doc_id", "text")
    resources = Resources(catalog, searches={})
    expected = collect_rows(normalize.normalize(reviews_df, resources))
    monkeypatch.setattr(lookup, "INLINE_ENTRIES", 40)
    monkeypatch.setattr(normalize, "INLINE_BYTES", 0, raising=False)
    monkeypatch.delattr(lookup, "checkpoint")
    assert_same_rows(normalize.normalize(reviews_df, resources), expected)
