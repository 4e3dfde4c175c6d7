"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A context is a sequence of preceding tokens, and its parent is the same sequence without the oldest token. A context
is a candidate if it occurs at a minimum share of all positions. This bounds the number of candidates, so the tree
structure can be broadcast. Next-word counts for each context cover the full corpus and vocabulary. That table grows
with the input, so it is joined and never collected in full.

A word with no explicit entry for a context backs off to a fixed multiple of its probability in the parent. The log
probability in the longest context is therefore a sum along the path from the root, and a text's score is a sum over
its transitions, so tokens never need to be sorted or regrouped.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftertaste.llm.arrays import iter_blocks, flatten_bytes, hash_spans, mix64
from aftertaste.llm.frames import skew_aware_join, materialise, text_hash, text_or_empty
from aftertaste.plans.shares import union_all

ROOT = 0

# The most frequent transitions are broadcast and the rest are joined. This affects performance only, never scores.
COMMON_TRANSITIONS = 1 << 18

# A word that is rare in training may be frequent in the scored texts, making it a hot key in that join. To avoid skew,
# up to CROWDED_TRANSITIONS more transitions are broadcast if they occur at least CROWDED_COUNT times in those texts.
CROWDED_TRANSITIONS = 1 << 16
CROWDED_COUNT = 100_000

_BLOCK_BYTES = 1 << 20
# Minimum occurrences within a block for a non-broadcast transition to be reported as a possible hot key.
_MIN_BLOCK_REPEATS = 8
# Tokens are 64-bit word hashes. The end-of-text token is the hash of the empty word, which cannot occur in a text.
_END_TOKEN_HASH = hash_spans(
    np.empty(0, np.uint8), np.zeros(1, np.int64), np.zeros(1, np.int64)
).view(np.int64)[0]
_SUM_COLUMN_TYPES = {"n_known": "long", "base_score": "double", "gain": "double"}


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Hyperparameters for fitting a suffix tree.

    A candidate context has at most `max_depth` tokens, and must occur at least `min_context_count` times and at
    `min_context_share` of all positions. A word gets an explicit entry if it follows the context at least `min_count`
    times. The candidate is retained if its KL divergence from its parent, multiplied by its count, exceeds
    `penalty` * log(count) per explicit entry.
    """

    max_depth: int = 3
    min_context_share: float = 1e-5
    min_context_count: int = 20
    min_count: int = 3
    penalty: float = 1.0


@dataclass(frozen=True)
class Contexts:
    """Candidate contexts, one per row, ordered by depth.

    A context's lookup `key` is the `salt` of the context at the previous position XOR the word at that position. Each
    row also has a `depth`, a `parent`, a count `n`, and the `log_backoff` weight for words without an explicit entry.
    """

    table: pd.DataFrame

    @cached_property
    def _places(self) -> pd.Index:
        return pd.Index(self.table["key"])

    def walk(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each depth, yield the positions with a context of that depth, their context ids and transition keys."""
        salts = self.table["salt"].to_numpy()
        positions = np.arange(len(words))
        states = np.full(len(words), ROOT)
        keys = words
        yield positions, states, keys
        for _ in range(self.table["depth"].iloc[-1]):
            states = self._places.get_indexer(keys)
            matched = np.flatnonzero(states > ROOT)
            # Each text follows the previous text's end token. Wrap around so the first text follows the last one's.
            positions = (positions[matched] + 1) % len(words)
            states = states[matched]
            keys = salts[states] ^ words[positions]
            yield positions, states, keys

    def extended(self, frequent: pd.DataFrame) -> "Contexts":
        """Add a level by appending each frequent `word` to its context. Contexts never cross a text boundary."""
        frequent = frequent[
            (frequent["word"] != _END_TOKEN_HASH) | (frequent["context"] == ROOT)
        ].sort_values(["context", "word"])
        prefixes = self.table.iloc[frequent["context"]]
        words = frequent["word"].to_numpy()
        keys = prefixes["salt"].to_numpy() ^ words
        parent_salts = self.table["salt"].to_numpy()[prefixes["parent"]]
        new_rows = {
            "key": keys,
            "salt": mix64(keys.view(np.uint64)).view(np.int64),
            "depth": prefixes["depth"].to_numpy() + 1,
            "parent": np.where(
                prefixes["depth"] == 0,
                ROOT,
                self._places.get_indexer(parent_salts ^ words),
            ),
            "n": frequent["n"].to_numpy(),
            "log_backoff": 0.0,
            "retained": False,
        }
        return (
            Contexts(pd.concat([self.table, pd.DataFrame(new_rows)], ignore_index=True))
            if len(keys)
            else self
        )

    def as_frame(self, spark: SparkSession, **columns: str) -> DataFrame:
        """Return a broadcast-hinted DataFrame of `context` ids and the columns given as `alias=column`."""
        data = {"context": self.table.index} | {
            name: self.table[column] for name, column in columns.items()
        }
        return F.broadcast(spark.createDataFrame(pa.table(data)))


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree.

    `transitions` has one row per transition out of a retained context, with its `key`, its count `n` and its
    contribution to each sum column.
    """

    n_tokens: int
    n_distinct: int
    contexts: Contexts
    transitions: DataFrame


def fit_suffix_tree(
    documents: DataFrame,
    config: SuffixTreeConfig = SuffixTreeConfig(),
    text: str = "text",
) -> SuffixTree:
    """Fit a suffix tree on the full texts, with one scan per depth. `documents` should be materialised.

    Texts are split on ASCII whitespace, A-Z is lower-cased, and an end token is appended. The root uses add-one
    smoothing, (count + 1) / (total tokens + distinct tokens + 1), where the final 1 is reserved for unknown words.
    Deeper contexts use Witten-Bell smoothing, weighting the parent's probabilities by the context's number of distinct
    next words.

    A null or empty text consists of just the end token. Duplicate rows are all counted, and other columns are ignored.
    Empty input gives a root-only tree with an empty vocabulary.
    """
    spark = documents.sparkSession
    texts = documents.select(text_or_empty(text).alias("text"))
    root = {
        "key": 0,
        "salt": 0,
        "depth": 0,
        "parent": ROOT,
        "n": 0,
        "log_backoff": 0.0,
        "retained": True,
    }
    contexts = Contexts(pd.DataFrame([root]))
    counts = materialise(_next_word_counts(texts, contexts))
    n_tokens, n_distinct = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    root_probability = (F.col("n") + 1) / (n_tokens + n_distinct + 1)
    levels = [
        counts.withColumns({"total": F.lit(n_tokens), "probability": root_probability})
    ]
    min_support = max(
        config.min_context_count,
        config.min_count,
        math.ceil(config.min_context_share * n_tokens),
    )

    for _ in range(config.max_depth):
        # Safe to collect: at most 1 / min_context_share rows can meet the threshold.
        frequent = (
            levels[-1]
            .where(F.col("n") >= min_support)
            .select("context", "word", "n")
            .toArrow()
            .to_pandas()
        )
        if (extended := contexts.extended(frequent)) is contexts:
            break
        contexts = extended
        levels.append(
            _smooth_probabilities(
                _next_word_counts(texts, contexts),
                levels[-1],
                contexts,
                config.min_count,
            )
        )
        test_results = (
            _apply_divergence_test(levels[-1], config.penalty)
            .toArrow()
            .to_pandas()
            .set_index("context")
        )
        contexts.table.loc[test_results.index, test_results.columns] = test_results

    table = contexts.table
    for depth in range(len(levels) - 1, 1, -1):
        table.loc[
            table["parent"][table["retained"] & (table["depth"] == depth)], "retained"
        ] = True
    return SuffixTree(
        n_tokens,
        n_distinct,
        contexts,
        materialise(_build_transitions(levels, contexts)),
    )


def score_texts(
    documents: DataFrame, tree: SuffixTree, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `mean_depth` for each input row.

    `score` is the log10 probability of the full text, predicting each token from its longest retained context.
    `mean_depth` is the mean length of those contexts, and `base_score` is the log10 probability using only the root.

    A null or empty text consists of just the end token. Duplicate rows and rows with a duplicate or null id are each
    scored on their own text. Other columns are ignored, and empty input gives empty output. `documents` should be
    materialised: it is scanned twice, or three times if words that are rare in the tree turn out to be hot keys.
    """
    doc_key = F.struct(
        F.col(doc_id).cast("long").alias("doc_id"), text_hash(text).alias("text_hash")
    )
    texts = documents.select(doc_key.alias("owner"), text_or_empty(text).alias("text"))
    broadcast = documents.sparkSession.sparkContext.broadcast
    common = _collect_by_key(
        tree.transitions.where(
            F.col("n") >= _broadcast_count_threshold(tree.transitions)
        )
    )
    shared = broadcast((tree.contexts.table, common))
    scored = _score_common_transitions(texts, shared)
    if hot_keys := _find_hot_keys(scored):
        shared = broadcast(
            (
                tree.contexts.table,
                pd.concat([common, _look_up(tree.transitions, hot_keys)]),
            )
        )
        scored = _score_common_transitions(texts, shared)

    # Every duplicate row emits its own transitions, so the sums are divided by the number of copies.
    rare_keys = _rare_keys(texts, shared)
    matched = rare_keys.join(tree.transitions.hint("shuffle_hash"), "key").select(
        "doc_id", "text_hash", *_SUM_COLUMN_TYPES
    )
    copies = scored.select("owner.*", F.lit(1).alias("n_copies"))
    by_doc = matched.unionByName(copies, allowMissingColumns=True).groupBy(
        "doc_id", "text_hash"
    )
    rare_sums = by_doc.agg(
        F.sum("n_copies").alias("n_copies"),
        *(F.sum(name).alias(f"more_{name}") for name in _SUM_COLUMN_TYPES),
    )
    rare_sums = materialise(
        rare_sums.withColumn("owner", F.struct("doc_id", "text_hash")).drop(
            "doc_id", "text_hash"
        )
    )

    totals = {
        name: F.expr(
            f"cast({name} + coalesce(more_{name}, 0) / n_copies AS {_SUM_COLUMN_TYPES[name]})"
        )
        for name in _SUM_COLUMN_TYPES
    }
    base_score = totals["base_score"] - F.col("n_tokens") * math.log10(
        tree.n_tokens + tree.n_distinct + 1
    )
    return skew_aware_join(
        scored, rare_sums, "owner", "n_copies", spread_by=["serial"]
    ).select(
        "owner.doc_id",
        "n_tokens",
        totals["n_known"].alias("n_known"),
        base_score.alias("base_score"),
        (base_score + totals["gain"]).alias("score"),
        "mean_depth",
    )


def _next_word_counts(texts: DataFrame, contexts: Contexts) -> DataFrame:
    """Count the occurrences `n` of each `word` after each context at the deepest level."""
    count_words = partial(
        _count_next_words,
        shared=texts.sparkSession.sparkContext.broadcast(contexts.table),
    )
    block_counts = texts.mapInArrow(count_words, "context int, word long, n long")
    # Counts are already aggregated per block, so Spark's map-side partial aggregation would gain little.
    return (
        block_counts.repartition("context", "word")
        .groupBy("context", "word")
        .agg(F.sum("n").alias("n"))
    )


def _smooth_probabilities(
    word_counts: DataFrame, parents: DataFrame, contexts: Contexts, min_count: int
) -> DataFrame:
    """Compute the smoothed `probability` of each word that follows a context at least `min_count` times.

    `inherited` is the word's smoothed probability in the parent context, and `expected` its relative frequency there.
    """
    # Collapse each context's rare next words into one row with a null word, since only their counts are needed.
    frequent_word = F.when(F.col("n") >= min_count, F.col("word")).alias("word")
    counts = materialise(
        word_counts.groupBy("context", frequent_word).agg(
            F.sum("n").alias("n"), F.count("*").alias("n_words")
        )
    )
    distinct_counts = counts.groupBy("context").agg(F.sum("n_words").alias("variety"))
    parent_probs = parents.selectExpr(
        "context AS parent", "word", "probability AS inherited", "n / total AS expected"
    )
    probability = F.expr("(n + variety * inherited) / (total + variety)").alias(
        "probability"
    )
    return materialise(
        counts.join(
            contexts.as_frame(counts.sparkSession, parent="parent", total="n"),
            "context",
        )
        .join(F.broadcast(distinct_counts), "context")
        .join(parent_probs, ["parent", "word"])
        .select(
            "context",
            "word",
            "n",
            "total",
            "variety",
            "inherited",
            "expected",
            probability,
        )
    )


def _apply_divergence_test(level: DataFrame, penalty: float) -> DataFrame:
    """Compute each context's `log_backoff` and `retained` flag, pooling words without an entry into one category."""
    stats = level.groupBy("context", "total", "variety").agg(
        F.count("*").alias("n_listed"),
        F.sum(F.expr("n * ln(n / total / expected)")).alias("listed_divergence"),
        (F.col("total") - F.sum("n")).alias("n_rest"),
        (1 - F.sum("inherited")).alias("inherited_rest"),
        (1 - F.sum("expected")).alias("expected_rest"),
    )
    divergence = F.expr(
        "listed_divergence + if(n_rest > 0, n_rest * ln(n_rest / total / expected_rest), 0)"
    )
    return stats.select(
        "context",
        F.expr("log10((n_rest / inherited_rest + variety) / (total + variety))").alias(
            "log_backoff"
        ),
        (divergence > penalty * F.col("n_listed") * F.log("total")).alias("retained"),
    )


def _build_transitions(levels: list[DataFrame], contexts: Contexts) -> DataFrame:
    """Compute each transition's score relative to an unknown word (at the root) or to backing off (below the root)."""
    nodes = contexts.as_frame(
        levels[0].sparkSession,
        salt="salt",
        log_backoff="log_backoff",
        retained="retained",
    )
    gain = "log10(probability / inherited) - log_backoff AS gain"
    root_level = levels[0].selectExpr(
        "word AS key", "n", "1L AS n_known", "log10(n + 1) AS base_score", "0D AS gain"
    )
    retained = (level.join(nodes, "context").where("retained") for level in levels[1:])
    deeper_levels = (
        level.selectExpr("word ^ salt AS key", "n", "0L n_known", "0D base_score", gain)
        for level in retained
    )
    return union_all([root_level, *deeper_levels])


def _broadcast_count_threshold(transitions: DataFrame) -> int:
    """Return the smallest power-of-two count threshold that selects at most `COMMON_TRANSITIONS` transitions."""
    histogram = transitions.groupBy(F.length(F.bin("n")) - 1).count().collect()
    exponents = (
        bits
        for bits in range(64)
        if sum(size for bucket, size in histogram if bucket >= bits)
        <= COMMON_TRANSITIONS
    )
    return 1 << next(exponents)


def _collect_by_key(transitions: DataFrame) -> pd.DataFrame:
    return transitions.toArrow().to_pandas().set_index("key")


def _look_up(transitions: DataFrame, keys: list[int]) -> pd.DataFrame:
    """Collect the transitions for a bounded list of `keys`. Missing keys are zero-filled and do not affect the sums."""
    keys_df = F.broadcast(
        transitions.sparkSession.createDataFrame(pa.table({"key": keys}))
    )
    return _collect_by_key(transitions.join(keys_df, "key")).reindex(keys, fill_value=0)


def _score_common_transitions(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """Compute each row's partial sums over the broadcast transitions.

    The first row of each block also lists the block's frequent non-broadcast keys in `repeated`.
    """
    sum_fields = ", ".join(
        f"{name} {dtype}" for name, dtype in _SUM_COLUMN_TYPES.items()
    )
    schema = f"""
        owner struct<doc_id:long, text_hash:long>, n_tokens long, mean_depth double, {sum_fields},
        repeated array<struct<key:long, n:long>>
    """
    scored = texts.mapInArrow(partial(_sum_common_transitions, shared=shared), schema)
    return materialise(scored.withColumn("serial", F.monotonically_increasing_id()))


def _find_hot_keys(scored: DataFrame) -> list[int]:
    counts = (
        scored.select(F.inline("repeated")).groupBy("key").agg(F.sum("n").alias("n"))
    )
    hot_keys = (
        counts.where(F.col("n") >= CROWDED_COUNT)
        .orderBy(F.desc("n"), "key")
        .limit(CROWDED_TRANSITIONS)
    )
    return [row.key for row in hot_keys.collect()]


def _rare_keys(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """Return one row per occurrence of a non-broadcast transition in each text."""
    return texts.mapInArrow(
        partial(_emit_rare_transitions, shared=shared),
        "doc_id long, text_hash long, key long",
    )


def _iter_tokenised_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each block of rows with its concatenated tokens and per-row token counts."""
    for batch in batches:
        for block in iter_blocks(batch["text"], _BLOCK_BYTES):
            data, bounds = flatten_bytes(
                pc.ascii_lower(
                    pc.binary_join_element_wise(batch["text"][block], "", " ")
                )
            )
            in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
            starts, stops = (
                np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
            )
            offsets = np.searchsorted(starts, bounds)
            words = hash_spans(data, starts, stops - starts).view(np.int64)
            yield batch[block], np.insert(words, offsets[1:], _END_TOKEN_HASH), np.diff(
                offsets
            ) + 1


def _count_next_words(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    contexts = Contexts(shared.value)
    for _, words, _ in _iter_tokenised_blocks(batches):
        *_, (positions, states, keys) = contexts.walk(words)
        codes, unique_keys = pd.factorize(keys)
        key_indices = np.empty(len(unique_keys), np.int64)
        key_indices[codes] = np.arange(len(codes))
        pairs = {
            "context": states[key_indices].astype(np.int32),
            "word": words[positions[key_indices]],
        }
        yield pa.record_batch(pairs | {"n": np.bincount(codes)})


def _iter_transitions(
    words: np.ndarray, n_tokens: np.ndarray, contexts: Contexts
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each depth, yield the row index, context id and key of every transition out of a retained context."""
    row_indices = np.repeat(np.arange(len(n_tokens)), n_tokens)
    retained = contexts.table["retained"].to_numpy()
    for positions, states, keys in contexts.walk(words):
        selected = np.flatnonzero(retained[states])
        yield row_indices[positions[selected]], states[selected], keys[selected]


def _sum_common_transitions(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    contexts = Contexts(shared.value[0])
    common = shared.value[1]
    # get_indexer returns -1 for non-broadcast keys, which selects the trailing zero weight.
    weights = {name: np.append(common[name], 0.0) for name in _SUM_COLUMN_TYPES}
    for rows, words, n_tokens in _iter_tokenised_blocks(batches):
        sums = {name: np.zeros(len(rows)) for name in _SUM_COLUMN_TYPES}
        depths = -n_tokens
        rare_keys = []
        for row_indices, states, keys in _iter_transitions(words, n_tokens, contexts):
            key_indices = common.index.get_indexer(keys)
            rare_keys.append(keys[key_indices < 0])
            for name in _SUM_COLUMN_TYPES:
                sums[name] += np.bincount(
                    row_indices, weights[name][key_indices], len(rows)
                )
            sums["gain"] += np.bincount(
                row_indices, contexts.table["log_backoff"].to_numpy()[states], len(rows)
            )
            depths += np.bincount(row_indices, minlength=len(rows))
        sums["n_known"] = sums["n_known"].astype(np.int64)
        columns = {
            "owner": rows["owner"],
            "n_tokens": n_tokens,
            "mean_depth": depths / n_tokens,
        } | sums
        yield pa.record_batch(
            columns
            | {"repeated": _repeated_key_counts(np.concatenate(rare_keys), len(rows))}
        )


def _repeated_key_counts(keys: np.ndarray, n_rows: int) -> pa.Array:
    """Build a list column with the block's frequent keys and their counts in the first row, and empty lists after."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    frequent = np.flatnonzero(counts >= _MIN_BLOCK_REPEATS)
    entries = pa.StructArray.from_arrays(
        [unique_keys[frequent], counts[frequent]], ["key", "n"]
    )
    return pa.ListArray.from_arrays([0] + [len(frequent)] * n_rows, entries)


def _emit_rare_transitions(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    contexts = Contexts(shared.value[0])
    common = shared.value[1]
    for rows, words, n_tokens in _iter_tokenised_blocks(batches):
        for row_indices, _, keys in _iter_transitions(words, n_tokens, contexts):
            rare = np.flatnonzero(common.index.get_indexer(keys) < 0)
            yield pa.RecordBatch.from_struct_array(
                rows["owner"].take(row_indices[rare])
            ).append_column("key", keys[rare])
