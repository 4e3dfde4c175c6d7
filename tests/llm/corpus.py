"""Small synthetic corpora and reference implementations for testing the operators."""

import os
import random
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 345 !?",
    "Ünïcode ÉÉ 日本語のテキスト 🙂🙂 a\u00a0 b\u3000 \nc\x1c d\x00e",
    "we're  sure\n\nthey'll've  \n\n it'r <|endoftext|>.<|endoftext|>  <|endo",
    "a" * 30_000,
]

# Output and intermediate column names used by the operators, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "content",
    "start",
    "length",
    "kept",
    "bucket",
    "node",
    "root",
    "draw",
    "host",
    "a.b",
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string, lang string, source string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def load_reference_encoder():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def ascii_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def remainder(doc_id: int | None, n_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str, *tables: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.execute(sql).fetchall()
