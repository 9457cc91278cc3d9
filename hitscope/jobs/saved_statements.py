"""Run analysts' saved SQL against the deduplicated catalogue. A failed statement does not stop the others."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from hitscope.dashboard.charts import choose_chart
from hitscope.dashboard.panels import Panel, run_panel_query
from hitscope.jobs.common import VIEW_NAME, load_catalog
from hitscope.operators.concurrency import run_concurrently
from hitscope.operators.materialize import create_local_df, workspace
from hitscope.policy import CUTOFFS, Cutoff
from hitscope.sources.files import make_unique_path


@dataclass(frozen=True)
class Statement:
    """A saved statement with its placeholders substituted. ``genre`` is None if the SQL had no placeholders."""

    statement_id: int
    genre: str | None
    title: str
    sql: str


@dataclass(frozen=True)
class Run:
    run_no: int
    statement: Statement
    panel: Panel


def run(
    listings: DataFrame,
    statements: DataFrame,
    output: str,
    cutoffs: Mapping[str, Cutoff] = CUTOFFS,
) -> list[Run]:
    """Run the saved ``statements`` against a temp view of the deduplicated listings, then drop the view."""
    with workspace(listings.sparkSession):
        load_catalog(listings)
        runs = run_on_view(statements, output, cutoffs)
        listings.sparkSession.catalog.dropTempView(VIEW_NAME)
    return runs


def run_on_view(
    statements: DataFrame, output: str, cutoffs: Mapping[str, Cutoff] = CUTOFFS
) -> list[Run]:
    """Run the statements against the existing view, writing results and a run log to a new folder under ``output``."""
    spark = statements.sparkSession
    folder = make_unique_path(output, "statements")

    def execute(run_no: int, statement: Statement) -> Run:
        query = partial(_run_read_only_sql, spark, statement.sql)
        return Run(
            run_no,
            statement,
            run_panel_query(statement.title, query, f"{folder}/run_{run_no}"),
        )

    numbered_statements = enumerate(expand_statements(statements, cutoffs), 1)
    runs = run_concurrently(
        spark,
        (
            partial(execute, run_no, statement)
            for run_no, statement in numbered_statements
        ),
    )
    build_run_log(spark, runs).write.parquet(f"{folder}/log")
    return runs


def expand_statements(
    statements: DataFrame, cutoffs: Mapping[str, Cutoff]
) -> Iterator[Statement]:
    """Yield statements in ID order, expanding those with ``{genre}`` or ``{threshold}`` placeholders once per genre."""
    for row in statements.orderBy("statement_id").toLocalIterator():
        title = " ".join((row.title or "").split()) or f"Statement {row.statement_id}"
        if "{genre}" not in row.sql_text and "{threshold}" not in row.sql_text:
            yield Statement(row.statement_id, None, title, row.sql_text)
            continue
        for genre, cutoff in sorted(cutoffs.items()):
            escaped_genre = genre.replace("\\", "\\\\").replace("'", "\\'")
            sql = row.sql_text.replace("{threshold}", str(cutoff.hit_min)).replace(
                "{genre}", escaped_genre
            )
            yield Statement(
                row.statement_id,
                genre,
                f"{title} ({genre}, hits from {cutoff.hit_min})",
                sql,
            )


def build_run_log(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """Return one row per run with its result row count or error message."""

    def to_row(run: Run) -> tuple:
        row_count = run.panel.result.row_count if run.panel.result else None
        return (
            run.run_no,
            run.statement.statement_id,
            run.statement.genre,
            run.panel.status,
            row_count,
            run.panel.error,
        )

    schema = "run_no int, statement_id bigint, genre string, status string, row_count bigint, error_message string"
    return create_local_df(spark, map(to_row, runs), schema)


def chart_choices(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """Return one row per run with its categorical and numeric column counts and its dashboard chart type."""

    def to_row(run: Run) -> tuple:
        result = run.panel.result
        run_key = (run.run_no, run.statement.statement_id)
        if result is None:
            return *run_key, None, None, "error"
        return (
            *run_key,
            len(result.categories),
            len(result.numbers),
            choose_chart(result),
        )

    schema = "run_no int, statement_id bigint, category_columns int, numeric_columns int, chart string"
    return create_local_df(spark, map(to_row, runs), schema)


def _run_read_only_sql(spark: SparkSession, sql: str) -> DataFrame:
    if not _is_read_only(spark, sql):
        raise PermissionError(
            "A saved statement may only read: it must be a query, DESCRIBE, SHOW or EXPLAIN."
        )
    return spark.sql(sql)


def _is_read_only(spark: SparkSession, sql: str) -> bool:
    """Check with Spark's parser, since ``spark.sql`` executes commands eagerly. Invalid syntax raises a parse error."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    plan = parser.parsePlan(sql)
    if plan.nodeName() == "ExplainCommand":
        # EXECUTE IMMEDIATE and CALL run during analysis, even under EXPLAIN.
        return not plan.logicalPlan().nodeName().endswith(("ExecuteImmediate", "Call"))
    if plan.nodeName().startswith(("Describe", "Show")):
        return True
    try:
        parser.parsePlan(f"DESCRIBE QUERY {sql}")
    except ParseException:
        return False
    return True
