"""Offline annotators and judges backed by word lists, for dry runs without API costs.

They simulate real service failures: each annotator rejects some texts, and one is verbose and often abstains.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftertaste.operators.clients import Annotator, split_words
from aftertaste.plans.sizing import collect_up_to

# Clients run inside tasks, so the lexicon must fit in a task's memory.
MAX_LEXICON_TOKENS = 2_000_000

WORDY_MAX_LENGTH = 1000
WORDY_MARGIN = 2


def build_offline_annotators(
    lexicon: DataFrame, max_tokens: int = MAX_LEXICON_TOKENS
) -> dict[str, Annotator]:
    """Build a registry of the 'terse' and 'wordy' annotators. Raise ValueError if the lexicon exceeds `max_tokens`."""
    polar_tokens = lexicon.where(F.col("valence") != 0).select(
        "token", F.signum("valence").cast("int")
    )
    signs = _shared(polar_tokens, max_tokens)

    def make_annotator(annotate_fn: Callable[..., str]) -> Annotator:
        return Annotator(lambda: partial(annotate_fn, signs.value))

    return {
        "terse": make_annotator(_annotate_terse),
        "wordy": make_annotator(_annotate_wordy),
    }


def build_offline_judges(
    vocabulary: DataFrame, max_tokens: int = MAX_LEXICON_TOKENS
) -> dict[str, Annotator]:
    """Build a registry of judges that protect each vocabulary `token` and keep the phrases that have a PMI score.

    'steady' always responds, and 'flaky' fails on odd-length subjects. Raise ValueError if the vocabulary exceeds
    `max_tokens`.
    """
    known_tokens = _shared(vocabulary.select("token", F.lit(True)), max_tokens)

    def judge_steady(request: Mapping[str, Any]) -> str:
        is_approved = (
            request["subject"] in known_tokens.value
            if request["kind"] == "word"
            else request["pmi_score"] is not None
        )
        return "Answer: 1" if is_approved else "0"

    def judge_flaky(request: Mapping[str, Any]) -> str:
        if len(request["subject"]) % 2:
            raise ConnectionError("the judge is out")
        return judge_steady(request)

    return {
        "steady": Annotator(lambda: judge_steady),
        "flaky": Annotator(lambda: judge_flaky),
    }


def _shared(entries: DataFrame, max_tokens: int) -> Broadcast:
    rows = collect_up_to(entries, max_tokens)
    if rows is None:
        raise ValueError(f"An offline client can hold at most {max_tokens} tokens")
    return entries.sparkSession.sparkContext.broadcast(dict(rows))


def _net_polarity(signs: Mapping[str, int], text: str) -> int:
    return sum(signs.get(token, 0) for token in split_words(text.lower()))


def _annotate_terse(signs: Mapping[str, int], request: Mapping[str, Any]) -> str:
    text = request["text"] or ""
    if not split_words(text):
        raise ValueError("nothing to rate")
    return str(max(-1, min(1, _net_polarity(signs, text))))


def _annotate_wordy(signs: Mapping[str, int], request: Mapping[str, Any]) -> str:
    text = request["text"] or ""
    if len(text) > WORDY_MAX_LENGTH:
        raise ValueError("text too long")
    polarity = _net_polarity(signs, text)
    if abs(polarity) < WORDY_MARGIN:
        return "unsure"
    return "1 positive" if polarity > 0 else "-1 negative"
