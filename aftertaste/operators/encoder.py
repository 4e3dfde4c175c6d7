"""Operators for pretrained encoders: tokenization, mean-pooled embeddings and batch inference on token id sequences."""

import re
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftertaste.functions.text import encoder_tokens
from aftertaste.plans.batches import to_list_array, as_matrix
from aftertaste.plans.lookup import Lookup
from aftertaste.plans.once import pin_columns
from aftertaste.plans.sizing import collect_up_to
from aftertaste.plans.vectors import VectorTable

# The encoder's input length and its special token ids.
SEQUENCE_LENGTH = 128
PAD_ID = 0
UNKNOWN_ID = 100
START_ID = 101
END_ID = 102

# Each task loads the whole model, so its vocabulary must fit in task memory.
MAX_MODEL_TOKENS = 4_000_000
MAX_ENCODER_TOKENS = 250_000

# Takes ids and masks of shape (reviews, length), and returns logits of shape (reviews, classes).
SequenceModel = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Takes texts, and returns their ids and masks, both of shape (texts, length) with the same length in every call.
SequenceTokenizer = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

# Takes texts, and returns one embedding per text.
SentenceEncoder = Callable[[list[str]], np.ndarray]


def broadcast_pickled(spark: SparkSession, pickled: bytes) -> Callable:
    """Broadcast a pickled encoder, tokenizer or model, and return a function that unpickles it inside a task."""
    broadcast = spark.sparkContext.broadcast(pickled)
    return lambda: cloudpickle.loads(broadcast.value)


def with_known_token_ids(
    df: DataFrame, token_ids: Lookup, text_col: str, output_col: str
) -> DataFrame:
    """Add the ids of the first `SEQUENCE_LENGTH` tokens, dropping those that are out of vocabulary."""
    ids_df = token_ids.apply(
        df, F.slice(encoder_tokens(text_col), 1, SEQUENCE_LENGTH), output_col
    )
    return ids_df.withColumn(output_col, F.array_compact(output_col))


def embed_text(
    df: DataFrame, token_ids: Lookup, vectors: VectorTable, text_col: str = "text"
) -> DataFrame:
    """Add `embedding`: the mean vector of the in-vocabulary tokens, or zeros if there are none.

    Also adds `n_tokens`, the token count after truncation, and `n_known`, how many of those are in the vocabulary.
    """
    ids_df = token_ids.apply(
        df, F.slice(encoder_tokens(text_col), 1, SEQUENCE_LENGTH), "_ids"
    )
    known_ids_df = ids_df.withColumns(
        {"n_tokens": F.size("_ids"), "_ids": F.array_compact("_ids")}
    )
    return vectors.mean(
        known_ids_df.withColumn("n_known", F.size("_ids")), "_ids", "embedding"
    ).drop("_ids")


def embed_with_encoder(
    df: DataFrame,
    load_encoder: Callable[[], SentenceEncoder],
    text_col: str = "text",
    batch_size: int = 32,
) -> DataFrame:
    """Add an `embedding` computed by a user-supplied sentence encoder. `load_encoder` runs once per task."""

    @F.arrow_udf("array<float>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder()
        for texts in (batch.fill_null("").to_pylist() for batch in batches):
            yield to_list_array(
                np.concatenate(
                    [encoder(list(chunk)) for chunk in batched(texts, batch_size)],
                    dtype=np.float32,
                )
            )

    return pin_columns(df, text_col).withColumn("embedding", encode(text_col))


def with_sequence_ids(
    df: DataFrame, token_ids: Lookup, text_col: str = "text"
) -> DataFrame:
    """Add `sequence_ids`, the token ids wrapped in start and end ids, and a `truncated` flag for overlong texts."""
    max_tokens = SEQUENCE_LENGTH - 2
    tokenized = df.withColumn("_tokens", encoder_tokens(text_col))
    unknown = F.lit(UNKNOWN_ID)
    start = F.array(F.lit(START_ID))
    end = F.array(F.lit(END_ID))
    ids_df = token_ids.apply(
        tokenized,
        F.slice("_tokens", 1, max_tokens),
        "_ids",
        lambda _, token_id: F.coalesce(token_id, unknown),
    )
    sequence_cols = {
        "sequence_ids": F.concat(start, "_ids", end),
        "truncated": F.size("_tokens") > max_tokens,
    }
    return ids_df.withColumns(sequence_cols).drop("_tokens", "_ids")


def encode_sequences(
    df: DataFrame, token_ids: Lookup, text_col: str = "text"
) -> DataFrame:
    """Add `input_ids` and `attention_mask`, both padded to the encoder's input length, and `truncated`."""
    n_ids = F.size("sequence_ids")
    n_padding = SEQUENCE_LENGTH - n_ids
    padded_cols = {
        "input_ids": F.concat(
            "sequence_ids", F.array_repeat(F.lit(PAD_ID).cast("bigint"), n_padding)
        ),
        "attention_mask": F.concat(
            F.array_repeat(F.lit(1), n_ids), F.array_repeat(F.lit(0), n_padding)
        ),
    }
    return (
        with_sequence_ids(df, token_ids, text_col)
        .withColumns(padded_cols)
        .drop("sequence_ids")
    )


def encode_with_tokenizer(
    df: DataFrame,
    load_tokenizer: Callable[[], SequenceTokenizer],
    text_col: str = "text",
    batch_size: int = 256,
) -> DataFrame:
    """Add `input_ids` and `attention_mask` from a user-supplied tokenizer. `load_tokenizer` runs once per task."""

    @F.arrow_udf("input_ids array<bigint>, attention_mask array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer()
        for texts in (batch.fill_null("").to_pylist() for batch in batches):
            ids, masks = zip(
                *(tokenizer(list(chunk)) for chunk in batched(texts, batch_size))
            )
            columns = to_list_array(np.concatenate(ids, dtype=np.int64)), to_list_array(
                np.concatenate(masks, dtype=np.int32)
            )
            yield pa.StructArray.from_arrays(columns, ["input_ids", "attention_mask"])

    encoded = pin_columns(df, text_col).withColumn("_encoded", encode(text_col))
    return encoded.select(*df.drop("input_ids", "attention_mask").columns, "_encoded.*")


def batch_predict(
    encoded: DataFrame, load_model: Callable[[], SequenceModel], batch_size: int = 8
) -> DataFrame:
    """Add `logits` and their argmax as `prediction` (the first class on ties). `load_model` runs once per task."""

    @F.arrow_udf("array<double>")
    def infer(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model = load_model()
        for ids, masks in (map(as_matrix, batch) for batch in batches):
            starts = range(0, len(ids), batch_size)
            logits = [
                model(
                    ids[start : start + batch_size], masks[start : start + batch_size]
                )
                for start in starts
            ]
            yield to_list_array(np.concatenate(logits, dtype=np.float64))

    scored = encoded.withColumn("logits", infer("input_ids", "attention_mask"))
    return scored.withColumn(
        "prediction",
        (F.array_position("logits", F.array_max("logits")) - 1).cast("int"),
    )


def build_folding_encoder(
    encoder_vocab: DataFrame, n_folds: int = 4, max_tokens: int = MAX_ENCODER_TOKENS
) -> SentenceEncoder:
    """Build a small sentence encoder: split the mean token vector into `n_folds` chunks, sum them and L2-normalise.

    Raises `ValueError` if the vocabulary is empty or has more than `max_tokens` tokens.
    """
    table = encoder_vocab.select("token", "vector").limit(max_tokens + 1).toArrow()
    if not 0 < len(table) <= max_tokens:
        raise ValueError(f"A sentence encoder needs 1 to {max_tokens} tokens")
    folded = (
        as_matrix(table["vector"].combine_chunks())
        .reshape(len(table), n_folds, -1)
        .sum(axis=1, dtype=np.float64)
    )
    token_to_index = {
        token: index for index, token in enumerate(table["token"].to_pylist())
    }

    def encode_text(text: str) -> np.ndarray:
        tokens = re.findall(r"\w+|[\S\x1c-\x1f]", text.lower())[:SEQUENCE_LENGTH]
        summed = folded[
            [token_to_index[token] for token in tokens if token in token_to_index]
        ].sum(axis=0)
        return summed / (np.linalg.norm(summed) or 1)

    return lambda texts: np.stack([encode_text(text) for text in texts])


def build_vector_sum_model(
    encoder_vocab: DataFrame, max_tokens: int = MAX_MODEL_TOKENS
) -> SequenceModel:
    """Build a minimal sequence model whose two logits sum the first two dimensions of the unmasked token vectors.

    Raises `ValueError` if the vocabulary has more than `max_tokens` tokens.
    """
    rows = collect_up_to(
        encoder_vocab.select("token_id", F.slice("vector", 1, 2)), max_tokens
    )
    if rows is None:
        raise ValueError(f"A sequence model can hold at most {max_tokens} tokens")
    # Append a sentinel with zero logits so that `searchsorted` always returns a valid index.
    token_ids, logits = map(
        np.array, zip(*sorted(rows), (np.iinfo(np.int64).max, [0.0, 0.0]))
    )

    def model(ids: np.ndarray, masks: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(token_ids, ids)
        return np.einsum(
            "rt,rtc->rc", masks * (token_ids[indices] == ids), logits[indices]
        )

    return model
