"""Entry points for the end-to-end batch jobs.

Jobs that write data accept an ``output`` directory. It defaults to a scratch directory, which is deleted when the
application exits.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hitscope.jobs import (
    dashboard,
    intake,
    market_report,
    model_studies,
    popularity_model,
    saved_statements,
    stored_tables,
    talent_report,
)
from hitscope.jobs.printing import print_table
from hitscope.operators.materialize import materialize, workspace
from hitscope.plans.catalog import catalog_ranking
from hitscope.plans.inputs import unpack_exports
from hitscope.plans.ordering import report_order
from hitscope.sources.files import create_scratch_dir
from hitscope.sources.ordered_csv import write_ordered_csv, read_ordered_csv
from hitscope.sources.tables import read_table

PRINTED_ROWS = 20


def market_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the market report on the CSV exports and return its table cells."""
    return market_report.run(spark, unpack_exports(spark, data_dir))


def talent_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the talent scouting report on the CSV exports and return its table cells."""
    return talent_report.run(spark, unpack_exports(spark, data_dir))


def model_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the CSV export rows dropped during cleaning, by reason, and the train/test split of the rest."""
    with workspace(spark):
        return intake.run(spark, unpack_exports(spark, data_dir))


def popularity_model_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train both models on the CSV exports and return row counts and test error metrics."""
    with workspace(spark):
        return popularity_model.run(
            spark, unpack_exports(spark, data_dir), _resolve_output_dir(spark, output)
        ).summary


def model_tuning_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate nine elastic net hyperparameter combinations, then evaluate and save the best model."""
    return model_studies.tune(
        read_table(spark, data_dir, "tracks"), _resolve_output_dir(spark, output)
    )


def hit_classifier_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a hit classifier, and return hit probabilities for the held-out tracks."""
    return model_studies.classify_hits(
        read_table(spark, data_dir, "tracks"), _resolve_output_dir(spark, output)
    )


def dashboard_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the dashboard from the CSV exports and return a summary of its query panels."""
    with workspace(spark):
        return dashboard.run(
            spark, unpack_exports(spark, data_dir), _resolve_output_dir(spark, output)
        ).summary


def saved_statements_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the analysts' saved SQL and return a log of each statement's result size or error."""
    return saved_statements.build_run_log(
        spark, _run_saved_statements(spark, data_dir, output)
    )


def chart_choice(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select a chart type for the result of each saved statement."""
    return saved_statements.chart_choices(
        spark, _run_saved_statements(spark, data_dir, output)
    )


def song_catalog_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group reissued tracks into songs and publish the track-to-song mapping."""
    return stored_tables.publish_songs(
        read_table(spark, data_dir, "tracks"), _resolve_output_dir(spark, output)
    )


def track_history_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the refreshes into the stored history of each track's genre and popularity."""
    history = stored_tables.TrackHistory(spark, _resolve_output_dir(spark, output))
    history.merge(read_table(spark, data_dir, "track_refreshes"))
    return history.read()


def ordered_export_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    query: Callable[[SparkSession, str], DataFrame] = catalog_ranking,
    printed_rows: int = PRINTED_ROWS,
) -> DataFrame:
    """Export a query (the catalogue ranking by default) to CSV in report order and read the files back."""
    with workspace(spark) as retain:
        result = materialize(query(spark, data_dir))
        order = report_order(query.__name__, result)
        path = write_ordered_csv(result, order, _resolve_output_dir(spark, output))
        records = retain(read_ordered_csv(spark, path, result.schema))
    # Parquet predicate pushdown skips the remaining records. Read one extra row to detect truncation.
    preview = records.filter(records.record_no <= printed_rows + 1)
    print_table(preview.orderBy("record_no").drop("record_no"), limit=printed_rows)
    print(f"Export: {path}")
    return records


def _resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return output or create_scratch_dir(spark, "output")


def _run_saved_statements(
    spark: SparkSession, data_dir: str, output: str | None
) -> list[saved_statements.Run]:
    listings = read_table(spark, data_dir, "tracks")
    statements = read_table(spark, data_dir, "saved_statements")
    return saved_statements.run(
        listings, statements, _resolve_output_dir(spark, output)
    )
