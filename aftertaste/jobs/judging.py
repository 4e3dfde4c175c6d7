"""Evaluate spelling corrections and candidate phrases with a live judge, caching replies to avoid repeat calls."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftertaste.functions.replies import parse_verdict
from aftertaste.jobs.workspace import Workspace
from aftertaste.operators import judge, ngrams, phrase_mining
from aftertaste.operators.clients import Annotator, Pacing, check_registered
from aftertaste.operators.normalize import clean_and_count_words
from aftertaste.operators.resources import Resources, get_listed_words
from aftertaste.operators.spelling import Corrector, find_corrections
from aftertaste.plans.scratch import checkpoint
from aftertaste.plans.shares import union_all
from aftertaste.plans.together import run_concurrently


def build_judge_questions(reviews: DataFrame, resources: Resources) -> DataFrame:
    """Build one question per (review, word) that a first spelling pass would correct, and one per candidate phrase."""

    def word_questions() -> DataFrame:
        cleaned, counts = clean_and_count_words(
            reviews.select("doc_id", "text"), resources
        )
        blocklist = get_listed_words(resources.catalog["word_lists"], "blocklist")
        corrector = Corrector(find_corrections(counts, resources.dictionary, blocklist))
        corrected = corrector.correct(cleaned.drop("text"))
        return judge.build_word_questions(
            corrector.occurrences(corrected, "corrected_text"), "corrected_text"
        )

    def phrase_questions() -> DataFrame:
        counts = ngrams.BigramCounts(
            ngrams.with_content_terms(reviews, resources.stopwords)
        )
        return judge.build_phrase_questions(
            phrase_mining.format_for_judge(
                phrase_mining.phrase_candidates(counts, counts)
            )
        )

    return checkpoint(
        union_all(
            run_concurrently(reviews.sparkSession, word_questions, phrase_questions)
        )
    )


def run_judge(
    questions: DataFrame,
    registry: Mapping[str, Annotator],
    judge_name: str,
    workspace: Workspace,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Send each question without a stored reply to `judge_name`, then save the whitelist and the judged phrases.

    Replies are saved at the interval set by `pacing`. A failed call is stored with its error and retried on the next
    run. A word is also resubmitted if its review has since been edited. Returns the questions with their `reply`,
    `verdict` and `answered_in` run number, all of which are null for pending questions.
    """
    check_registered([judge_name], registry)
    store = workspace["judge_replies"]
    question_key = F.struct(*judge.QUESTION_KEY_COLUMNS).alias("question")

    def join_replies() -> DataFrame:
        replies = (
            store.read()
            .dropna(subset="reply")
            .select(question_key, "reply", F.col("run").alias("answered_in"))
        )
        return (
            questions.select("*", question_key)
            .join(replies, "question", "left")
            .drop("question")
        )

    store.recover()
    run_number = F.lit((store.read().agg(F.max("run")).first()[0] or 0) + 1).alias(
        "run"
    )
    pending = checkpoint(
        join_replies()
        .where(F.col("reply").isNull())
        .select(*questions.columns, run_number)
    )
    if n_pending := pending.count():
        store.record(
            lambda journal: judge.ask_judge(
                pending, registry[judge_name], pacing, journal
            ),
            n_pending,
        )
    store.compact()

    judged = checkpoint(
        join_replies()
        .drop("prompt")
        .withColumn("verdict", parse_verdict(F.col("reply")))
    )
    workspace["whitelist"].replace(
        judged.where("kind = 'word' AND verdict = 1")
        .selectExpr("subject word")
        .distinct()
    )
    workspace["phrase_candidates"].replace(
        judged.where("kind = 'phrase'").withColumnRenamed("subject", "bigram")
    )
    return judged
