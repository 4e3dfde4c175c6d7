import os

import pytest

from aftertaste.operators import nearest_terms, phrases
from aftertaste.plans import joins, lookup, vectors
from aftertaste.session import build_session
from tests.awkward_rows import write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_with_edge_case_rows(small_dir, output_dir)
    return output_dir


@pytest.fixture
def tiny_broadcasts(monkeypatch):
    """Lower the broadcast and inlining thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(lookup, "INLINE_ENTRIES", 40)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(nearest_terms, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(vectors, "HEAD_NUMBERS", 1500 * 384)
    monkeypatch.setattr(phrases, "INLINE_RULES", 40)
