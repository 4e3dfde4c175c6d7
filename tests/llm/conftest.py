import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aftertaste.llm import frames
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions, as large ones do."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def no_automatic_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def few_hot_keys(monkeypatch):
    """Lower the hot key limit so that small tables use both the broadcast and shuffle join paths, as large ones do."""
    monkeypatch.setattr(frames, "HOT_KEYS", 2)


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Write the sample documents, labels and pages with added nulls, duplicates and edge-case texts."""
    output_dir = tmp_path_factory.mktemp("odd")
    duplicate_text = read_rows(small_dir)[3]["text"]
    metadata = [
        (None, None, None),
        ("en", "src1", 5),
        ("", "", -1),
        ("é", None, (1 << 63) - 1),
        ("Z", "src2", 0),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        duplicate_text,
        duplicate_text,
        duplicate_text.upper(),
        "PASSWORD = 'Zq81LmT0vXr7' 🙂 0123456789abcdef0",
    ]
    urls = [
        None,
        "",
        "example.net/en/3",
        "HTTP://A.Example.NET/en/3?x#y",
        "://org/fr/",
        "x://é.com/" + "a/" * 300,
    ]
    extra_rows = {
        "documents": [
            (900_000 + i, text, *metadata[i % len(metadata)])
            for i, text in enumerate(texts * 2)
        ],
        "labels": [(900_000, 1, None), (900_001, None, 1), (900_016, 1, 1), (-5, 1, 1)],
        "pages": [(900_000 + i, url, None) for i, url in enumerate(urls * 2)],
    }
    for name, rows in extra_rows.items():
        sample = pq.read_table(f"{small_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(sample.column_names, row)) for row in rows], sample.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
