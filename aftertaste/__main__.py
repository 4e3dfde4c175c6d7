"""The command line: python -m aftertaste COMMAND, or this file under spark-submit."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from aftertaste import queries
from aftertaste.jobs.end_to_end import STAGES, Project, StageFailed, run_end_to_end
from aftertaste.jobs.ingestion import ingest_lines
from aftertaste.jobs.judging import run_judge, build_judge_questions
from aftertaste.jobs.modelling import score_delivery
from aftertaste.jobs.preparation import adapt_to_corpus
from aftertaste.jobs.workspace import Workspace
from aftertaste.ml.store import load_classifier
from aftertaste.operators.clients import CALLS_PER_SAVE, Pacing
from aftertaste.operators.ingest import classify_lines, latest_records, records
from aftertaste.operators.resources import Resources
from aftertaste.plans.scratch import checkpoint
from aftertaste.session import build_session
from aftertaste.sources.catalog import Catalog
from aftertaste.sources.csv_files import write_csv
from aftertaste.sources.deliveries import read_delivered_files

log = logging.getLogger("aftertaste")


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    names = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if not module.name.endswith("_sql")
    )
    modules = [importlib.import_module(f"{queries.__name__}.{name}") for name in names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def list_queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in available_queries().items():
        print(f"{name:28}{inspect.getdoc(function).splitlines()[0]}")


def query(options: argparse.Namespace) -> None:
    """Run one query, and show its first rows or write all of them to a new Parquet folder."""
    result = available_queries()[options.name](
        build_session(input_path=options.input), options.input
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(40, truncate=60)


def run(options: argparse.Namespace) -> None:
    """Label, reconcile, preprocess, enrich, train and score."""
    spark = build_session(input_path=options.deliveries or options.input)
    settings = options.panel, options.skip_labelling
    run_end_to_end(
        spark,
        options.input,
        options.output,
        *settings,
        **_load_delivered_tables(spark, options.deliveries),
    )


def stage(options: argparse.Namespace) -> None:
    """Run one of those stages alone, on what earlier runs left in the workspace."""
    spark = build_session(input_path=options.deliveries or options.input)
    inputs = Catalog(
        spark, options.input, **_load_delivered_tables(spark, options.deliveries)
    )
    Project(
        inputs, Workspace(spark, options.output), options.panel, options.trust_supplied
    ).run(options.name)


def judge(options: argparse.Namespace) -> None:
    """Have a live judge rule on spelling corrections and candidate phrases, resuming from its stored replies."""
    spark = build_session(input_path=options.input)
    inputs = Catalog(spark, options.input)
    workspace = Workspace(spark, options.output)
    questions = build_judge_questions(inputs.texts(), Resources(inputs))
    pacing = Pacing(calls_per_save=options.calls_per_save)
    run_judge(questions, {"judge": options.client}, "judge", workspace, pacing)


def adapt(options: argparse.Namespace) -> None:
    """Learn the whitelist and phrase rules of labelled reviews, and write the training tables with them."""
    spark = build_session(input_path=options.input)
    adapt_to_corpus(Catalog(spark, options.input), Workspace(spark, options.output))


def ingest(options: argparse.Namespace) -> None:
    """Load delivered id|text files into a workspace, setting bad lines aside."""
    spark = build_session(input_path=options.input)
    ingest_lines(
        read_delivered_files(spark, options.input), Workspace(spark, options.output)
    )


def score(options: argparse.Namespace) -> None:
    """Score delivered id|text files with the saved models of a workspace, without training again."""
    spark = build_session(input_path=options.input)
    lines = read_delivered_files(spark, options.input)
    score_delivery(
        lines, Workspace(spark, options.output), trust_supplied=options.trust_supplied
    )


def predict(options: argparse.Namespace) -> None:
    """Score the records of id|text files with a saved model, and write the predictions as CSV."""
    spark = build_session(input_path=options.input)
    model = load_classifier(spark, options.model, trust_supplied=options.trust_supplied)
    reviews = records(
        classify_lines(read_delivered_files(spark, options.input))
    ).select("doc_id", "text")
    log.info("Wrote %s", write_csv(model.transform(reviews), options.output))


def _load_delivered_tables(
    spark: SparkSession, path: str | None
) -> dict[str, DataFrame]:
    """The input tables that delivered files take the place of."""
    if not path:
        return {}
    lines = read_delivered_files(spark, path, numbered=True)
    return {"reviews": checkpoint(latest_records(records(classify_lines(lines))))}


def build_parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="aftertaste")
    commands = top.add_subparsers(required=True)

    def command(
        action: Callable[[argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        options.add_argument("--input", required=True, metavar="FOLDER")
        options.add_argument("--output", required=action is not query, metavar="FOLDER")
        options.set_defaults(action=action)
        return options

    commands.add_parser("list", help=list_queries.__doc__).set_defaults(
        action=list_queries
    )
    command(query).add_argument("name", choices=available_queries(), metavar="NAME")
    whole = command(run)
    single = command(stage)
    judging = command(judge)
    whole.add_argument(
        "--skip-labelling",
        action="store_true",
        help="use the labelled table if it exists",
    )
    single.add_argument("name", choices=STAGES)
    judging.add_argument(
        "--client", required=True, metavar="MODULE:NAME", type=pkgutil.resolve_name
    )
    for add in (whole.add_argument, single.add_argument):
        add(
            "--deliveries",
            metavar="FOLDER",
            help="take the reviews from id|text files, *_train.csv and *_valid.csv",
        )
        add(
            "--panel",
            metavar="MODULE:NAME",
            type=pkgutil.resolve_name,
            help="live annotators instead of the call log",
        )
    judging.add_argument(
        "--calls-per-save",
        type=int,
        default=CALLS_PER_SAVE,
        help="the most that one task can lose",
    )
    command(adapt)
    command(ingest)
    scoring = command(score)
    predicting = command(predict)
    predicting.add_argument("--model", required=True, metavar="FOLDER")
    for add in (single.add_argument, scoring.add_argument, predicting.add_argument):
        add(
            "--trust-supplied",
            action="store_true",
            help="run the encoders and networks that were saved with models",
        )
    return top


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.action(options)
    except (StageFailed, FileNotFoundError, PermissionError) as failure:
        log.exception("%s", failure)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
