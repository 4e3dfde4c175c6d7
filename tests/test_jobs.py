"""Tests for the training, evaluation and export jobs and the end-to-end pipeline."""

import shutil
import sys

import pytest

from aftertaste.__main__ import main
from aftertaste.ml.classifiers import MODEL_NAMES, build_recipes
from aftertaste.operators.labels import ANNOTATORS
from aftertaste.operators.resources import Resources
from aftertaste.queries.labelling_sql import LABELLED_REVIEWS
from aftertaste.sources.catalog import Catalog


def small_forest_recipes(catalog: Catalog):
    """Build all seven recipes with fewer boosted trees. These tests cover the jobs; the full model is tested separately."""
    recipes = build_recipes(Resources(catalog))
    recipes[MODEL_NAMES.index("tfidf_svd_gbt")].steps[-1].n_trees = 10
    return recipes


@pytest.mark.usefixtures("spark")
def test_cli_lists_and_runs_queries_by_name(small_dir, capsys):
    assert main(["list"]) == main(["query", "top_words", "--input", small_dir]) == 0
    stdout = capsys.readouterr().out
    assert "stream_term_counts" in stdout and "freq_percent" in stdout
