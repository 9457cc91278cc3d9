"""Dashboard job that renders report queries, saved statements and model results on one HTML page."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitscope.dashboard import page
from hitscope.dashboard.charts import chart_data, choose_chart
from hitscope.dashboard.panels import Panel, run_panel_query, describe_failure
from hitscope.jobs import (
    market_report,
    popularity_model,
    saved_statements,
    talent_report,
)
from hitscope.jobs.common import VIEW_NAME, load_catalog
from hitscope.jobs.report import Section
from hitscope.models.evaluation import downsample_predictions
from hitscope.operators.concurrency import run_concurrently
from hitscope.operators.materialize import create_local_df, workspace
from hitscope.policy import CUTOFFS, Cutoff
from hitscope.sources.csv_exports import DOUBLED_QUOTE, Load, load_exports, read_exports
from hitscope.sources.files import make_unique_path, write_text

QUERY_LIMIT = 4

_MODEL_TITLE = "Predicting popularity from sound"
_SUMMARY_SCHEMA = (
    "panel int, source string, status string, row_count bigint, chart string, "
    "value_column string, value_min double, value_max double"
)


@dataclass(frozen=True)
class Dashboard:
    """The path of the HTML page and a ``summary`` with one row per query panel."""

    page_path: str
    summary: DataFrame


@dataclass(frozen=True)
class _RenderedPanel:
    html: str
    summary: tuple


def run(
    spark: SparkSession,
    csv_path: str,
    output: str,
    query_limit: int = QUERY_LIMIT,
    skip_queries: bool = False,
    skip_models: bool = False,
    statements: DataFrame | None = None,
    sections: Sequence[Section] | None = None,
    escape: str = DOUBLED_QUOTE,
    cutoffs: Mapping[str, Cutoff] = CUTOFFS,
) -> Dashboard:
    """Write the dashboard page and its chart data to a new folder under ``output``.

    The page shows the first ``query_limit`` of the ``sections`` (by default, those of both reports), then any saved
    ``statements``, then the model results. A failed query, chart or model shows its error without affecting the
    other panels. The exports are parsed once, and the ``tracks_deduplicated`` view is dropped when the job finishes.
    """
    if sections is None:
        sections = market_report.sections(cutoffs) + talent_report.sections(cutoffs)
    folder = make_unique_path(output, "dashboard")

    def build_query_panels(load: Load | None) -> list[_RenderedPanel]:
        if skip_queries:
            return []
        tracks = load_catalog(
            read_exports(spark, csv_path, escape) if load is None else load.listings
        )
        tasks = [
            partial(_render_section_panel, section, tracks, folder)
            for section in sections[:query_limit]
        ]
        if statements is not None:
            runs = saved_statements.run_on_view(statements, folder, cutoffs)
            tasks += [
                partial(_render_panel, f"run_{run.run_no}", run.panel, folder)
                for run in runs
            ]
        return run_concurrently(spark, tasks)

    def build_model_panels(load: Load | None) -> list[str]:
        return [] if load is None else [_build_model_panel(load, folder, list(cutoffs))]

    with workspace(spark):
        exports = (
            None
            if skip_models
            else load_exports(
                spark, csv_path, escape, list(cutoffs) if skip_queries else None
            )
        )
        query_panels, model_html = run_concurrently(
            spark,
            [
                partial(build_query_panels, exports),
                partial(build_model_panels, exports),
            ],
        )
        if not skip_queries:
            spark.catalog.dropTempView(VIEW_NAME)
    page_path = f"{folder}/index.html"
    write_text(
        spark,
        page_path,
        page.render_page(
            "Catalogue dashboard",
            [*(panel.html for panel in query_panels), *model_html],
        ),
    )
    print(f"Dashboard: {page_path}")
    summary = [
        (panel_no, *panel.summary) for panel_no, panel in enumerate(query_panels, 1)
    ]
    return Dashboard(page_path, create_local_df(spark, summary, _SUMMARY_SCHEMA))


def _render_section_panel(
    section: Section, tracks: DataFrame, folder: str
) -> _RenderedPanel:
    path = f"{folder}/results/{section.name}"
    panel = run_panel_query(
        section.title, lambda: section.build(tracks).orderBy(*section.order()), path
    )
    return _render_panel(section.name, panel, folder, keep_empty_cells=True)


def _render_panel(
    source: str, panel: Panel, folder: str, keep_empty_cells: bool = False
) -> _RenderedPanel:
    result = panel.result
    if result is None:
        print(f"{source} failed. {panel.error}")
        return _RenderedPanel(
            page.render_query_section(panel, "error", []),
            (source, panel.status, None, None, None, None, None),
        )

    chart = choose_chart(result, keep_empty_cells)
    try:
        chart_df = chart_data(result, chart, keep_empty_cells)
        chart_rows = chart_df.collect()
        create_local_df(chart_df.sparkSession, chart_rows, chart_df.schema).write.json(
            f"{folder}/charts/{source}"
        )
        html = page.render_query_section(panel, chart, chart_rows)
    except Exception as exc:
        print(f"The chart of {source} failed. {describe_failure(exc)}")
        html = page.render_query_section(
            panel, chart, [], notice=f"No chart. {describe_failure(exc)}"
        )
    value_stats = (None, None, None)
    if result.numbers:
        value_column = result.numbers[-1]
        value_stats = (
            value_column,
            *result.head_table.agg(F.min(value_column), F.max(value_column)).first(),
        )
    return _RenderedPanel(
        html, (source, panel.status, result.row_count, chart, *value_stats)
    )


def _build_model_panel(load: Load, folder: str, genres: Sequence[str]) -> str:
    try:
        return _render_model_report(
            popularity_model.run_on_loaded_exports(load, folder, genres)
        )
    except Exception as exc:
        print(f"The models failed. {describe_failure(exc)}")
        return page.render_notice_section(
            _MODEL_TITLE, f"Not available. {describe_failure(exc)}"
        )


def _render_model_report(report: popularity_model.ModelReport) -> str:
    if not all(model.is_trained for model in report.models.values()):
        return page.render_notice_section(
            _MODEL_TITLE, "Not available. There are no rows to train on."
        )
    return page.render_model_section(
        _MODEL_TITLE,
        report.summary.collect(),
        downsample_predictions(report.actual_vs_predicted, page.PLOT_WIDTH).collect(),
        report.top_features.orderBy("place").collect(),
    )
