"""Validate spelling corrections and candidate phrases using binary verdicts from an LLM judge.

Replies have the columns (kind, subject, doc_id, reply), whether they come from a stored log or from `ask_judge`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftertaste.functions.replies import parse_verdict
from aftertaste.functions.text import strip_spaces
from aftertaste.operators.clients import Annotator, Pacing, call_clients
from aftertaste.plans.ranking import with_row_number
from aftertaste.sources.journal import Journal

# Unique key of a question. Includes `text_hash` because a verdict on a word is only valid for the text the judge saw.
QUESTION_KEY_COLUMNS = ["kind", "subject", "doc_id", "text_hash"]

WORD_PROMPT = (
    "A restaurant review reads:\n\n%s\n\nThe guest wrote '%s', and a spelling checker makes it '%s'. "
    "Reply 1 if the word was right as the guest wrote it, or 0 if it was a mistake."
)
PHRASE_PROMPT = (
    "The word pair '%s' occurs %s times in restaurant reviews; its pointwise mutual information is %s. "
    "Reply 1 if it means more than its two words and should be one token, or 0 if not."
)


def build_word_questions(
    occurrences: DataFrame, context_col: str = "cleaned"
) -> DataFrame:
    """Build one question per review and corrected word from `Corrector.occurrences`, which must keep `context_col`."""
    prompt = F.format_string(WORD_PROMPT, context_col, "word", "suggestion")
    null_phrase_cols = {
        "frequency": F.lit(None).cast("bigint"),
        "pmi_score": F.lit(None).cast("double"),
    }
    deduplicated = occurrences.dropDuplicates(["doc_id", "word"]).withColumn(
        "text_hash", F.xxhash64(context_col)
    )
    return _build_questions(
        deduplicated.withColumns(null_phrase_cols), "word", "word", prompt
    )


def build_phrase_questions(candidates: DataFrame) -> DataFrame:
    """Build one question per (bigram, frequency, pmi_score) row."""
    pmi = F.coalesce(F.col("pmi_score").cast("string"), F.lit("unknown"))
    prompt = F.format_string(PHRASE_PROMPT, "bigram", "frequency", pmi)
    null_review_cols = dict.fromkeys(
        ["doc_id", "text_hash"], F.lit(None).cast("bigint")
    )
    return _build_questions(
        candidates.withColumns(null_review_cols), "phrase", "bigram", prompt
    )


def ask_judge(
    questions: DataFrame,
    judge: Annotator,
    pacing: Pacing = Pacing(),
    journal: Journal | None = None,
) -> DataFrame:
    """Send the questions to a live judge and replace each prompt with its `reply`. Failed calls populate `error`."""
    passthrough_cols = questions.drop("prompt").columns
    requests = questions.withColumn("annotator", F.lit("judge"))
    return call_clients(
        requests, {"judge": judge}, pacing, bool, passthrough_cols, journal
    ).select(*passthrough_cols, "reply", "error")


def judge_corrections(occurrences: DataFrame, replies: DataFrame) -> DataFrame:
    """Add `verdict`: 1 if any reply for that word and review accepts it as written, else 0; null with no replies."""
    answers = (
        _answers(replies, "word")
        .dropna(subset="doc_id")
        .groupBy("doc_id", F.col("subject").alias("word"))
    )
    verdicts = answers.agg(F.max("verdict").alias("verdict"))
    return occurrences.join(verdicts, ["doc_id", "word"], "left").select(
        *occurrences.columns, "verdict"
    )


def judge_phrases(candidates: DataFrame, replies: DataFrame) -> DataFrame:
    """Add `verdict`: 1 if any reply accepts the bigram as a phrase, else 0; null with no replies."""
    answers = _answers(replies, "phrase").groupBy(F.col("subject").alias("bigram"))
    return candidates.join(
        answers.agg(F.max("verdict").alias("verdict")), "bigram", "left"
    )


def build_whitelist(replies: DataFrame) -> DataFrame:
    """Return words approved at least once, with reply counts and their row number (`place`) in code point order."""
    answers = _answers(replies, "word").groupBy(strip_spaces("subject").alias("word"))
    counts = answers.agg(
        F.count("*").alias("n_replies"), F.sum("verdict").alias("n_approvals")
    )
    approved = counts.where((F.col("n_approvals") > 0) & (F.col("word") != ""))
    return with_row_number(approved, ["word"], "place").select(
        "word", "place", "n_replies", "n_approvals"
    )


def _build_questions(
    df: DataFrame, kind: str, subject_col: str, prompt: Column
) -> DataFrame:
    questions = df.withColumns(
        {"kind": F.lit(kind), "subject": F.col(subject_col), "prompt": prompt}
    )
    return questions.select(*QUESTION_KEY_COLUMNS, "frequency", "pmi_score", "prompt")


def _answers(replies: DataFrame, kind: str) -> DataFrame:
    answered = replies.where((F.col("kind") == kind) & F.col("reply").isNotNull())
    return answered.withColumn("verdict", parse_verdict(F.col("reply")))
