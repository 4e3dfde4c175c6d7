"""Load delivered review files and merge them into the reviews table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftertaste.jobs.workspace import Workspace
from aftertaste.operators import ingest
from aftertaste.plans.joins import SideTable
from aftertaste.plans.together import run_concurrently
from aftertaste.sources.table import Table


def ingest_lines(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Append valid records and quarantine malformed lines, skipping files that have already been loaded."""
    classified = ingest.classify_lines(lines)
    run_concurrently(
        workspace.spark,
        lambda: _append_new_files(
            workspace["delivered_reviews"], ingest.records(classified)
        ),
        lambda: _append_new_files(
            workspace["quarantine"], ingest.bad_lines(classified)
        ),
    )
    return workspace["delivered_reviews"].read()


def init_review_table(reviews: DataFrame, workspace: Workspace) -> None:
    """Initialise the merge target table. Each row's `merge_action` is 'kept' until a delivery includes its id."""
    text = ingest.stored_text(F.col("text"), F.col("split"))
    workspace["reviews"].replace(
        reviews.withColumns({"text": text, "merge_action": F.lit("kept")})
    )


def merge_delivery(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert the latest delivered record per id in a single write of only those rows, and return the full table."""
    table = workspace["reviews"]
    delivered = ingest.latest_records(ingest.records(ingest.classify_lines(lines)))
    table.add(ingest.delivery_changes(table.read(), delivered))
    table.compact_if_due()
    return table.read()


def _append_new_files(table: Table, df: DataFrame) -> None:
    if table.exists():
        loaded_files = SideTable(
            table.read().select("file_name", F.lit(True).alias("loaded")).distinct()
        )
        df = loaded_files.join_to(
            df, ["file_name"], spread_by=df.columns, how="left"
        ).where(F.col("loaded").isNull())
    table.add(df)
