"""End-to-end tests for the batch jobs: console output, written files and charts."""

import json
import math
import re
from pathlib import Path

import pytest

from hitscope.jobs import (
    dashboard,
    market_report,
    popularity_model,
    printing,
    saved_statements,
    talent_report,
)
from hitscope.jobs.common import VIEW_NAME
from hitscope.jobs.report import Section, run_sections
from hitscope.models.regressors import boosted, linear
from hitscope.plans import jobs as plans
from hitscope.plans import sql
from hitscope.policy import CUTOFFS, Cutoff
from hitscope.schema import LISTING_COLUMNS
from hitscope.sources.files import get_checkpoint_root, list_dir
from tests.catalogues import make_listing, write_export
from tests.helpers import connect_duckdb, make_df, collect_sorted_tuples


def statements(spark, *sql_texts, title=None):
    rows = [
        {"statement_id": i, "title": title, "sql_text": text}
        for i, text in enumerate(sql_texts, 1)
    ]
    return make_df(spark, rows, "saved_statements")


def read_json_rows(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in directory.glob("*.json")
        for line in part.read_text("utf-8").splitlines()
    ]


@pytest.mark.parametrize(
    ("report", "phrases"),
    [
        (market_report, ["popularity: integer", "unique_tracks"]),
        (
            talent_report,
            ["Pop: a hit from popularity 77", "Rap: a hit from popularity 73"],
        ),
    ],
)
def test_report_prints_sections_in_order_and_registers_temp_view(
    spark, tmp_path, capsys, report, phrases
):
    spark.catalog.dropTempView(VIEW_NAME)
    report.run(
        spark,
        write_export(
            tmp_path,
            [make_listing(), make_listing(genre="Rap"), make_listing(track_id="u")],
        ),
    )
    stdout = capsys.readouterr().out
    positions = [
        stdout.index(f"== {section.title} ==") for section in report.sections()
    ]
    assert positions == sorted(positions)
    assert all(phrase in stdout for phrase in phrases)
    assert spark.table(VIEW_NAME).columns == list(LISTING_COLUMNS)
    assert collect_sorted_tuples(spark.table(VIEW_NAME), "track_id", "genre") == [
        ("t", "Pop"),
        ("u", "Pop"),
    ]


def test_saved_statement_row_counts_match_duckdb(spark, data_dirs):
    connection = connect_duckdb(data_dirs["sf0.01"])
    connection.execute(f"CREATE TABLE {VIEW_NAME} AS {sql.statement('dedup_tracks')}")
    sql_by_id = dict(
        connection.execute(
            "SELECT statement_id, sql_text FROM saved_statements"
        ).fetchall()
    )
    run_log = (
        plans.saved_statements_job(spark, data_dirs["sf0.01"])
        .orderBy("run_no")
        .collect()
    )
    assert [(run.statement_id, run.genre) for run in run_log] == [
        (stmt_id, genre)
        for stmt_id in sorted(sql_by_id)
        for genre in (CUTOFFS if "{genre}" in sql_by_id[stmt_id] else [None])
    ]
    for run in run_log:
        query = sql_by_id[run.statement_id].format(
            genre=run.genre, threshold=run.genre and CUTOFFS[run.genre].hit_min
        )
        if run.status == "ok":
            assert (run.row_count, run.error_message) == (
                len(connection.execute(query).fetchall()),
                None,
            )
        else:
            assert run.row_count is None and run.error_message
            with pytest.raises(Exception, match="Error"):
                connection.execute(query)


def test_saved_statements_run_in_isolation(spark, tmp_path):
    statements_df = statements(
        spark,
        f"DROP VIEW {VIEW_NAME}",
        "SET spark.sql.shuffle.partitions = 1",
        f"SELECT raise_error(genre) FROM {VIEW_NAME}",
        "",
        f"SELECT genre, genre, count(*), NULL, array(1), '{{x}}' FROM {VIEW_NAME} GROUP BY genre; -- done",
        "SELECT id FROM range(0, 5000, 1, 7) ORDER BY id DESC",
    )
    runs = saved_statements.run(
        make_df(spark, [make_listing()]), statements_df, str(tmp_path)
    )
    assert [run.panel.status for run in runs] == ["error"] * 4 + ["ok"] * 2
    assert spark.conf.get("spark.sql.shuffle.partitions") != "1"
    largest_result = runs[-1].panel.result
    assert [row.id for row in largest_result.head] == list(range(4999, 4979, -1))
    assert (
        largest_result.row_count
        == spark.read.parquet(largest_result.path).count()
        == 5000
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/*/log")
    ) == collect_sorted_tuples(saved_statements.build_run_log(spark, runs))


def test_genre_substitution_escapes_quotes(spark, tmp_path):
    statements_df = statements(
        spark,
        f"SELECT * FROM {VIEW_NAME} WHERE genre = '{{genre}}' AND popularity >= {{threshold}}",
    )
    listings_df = make_df(spark, [make_listing(genre="Kids' Songs")])
    (run,) = saved_statements.run(
        listings_df, statements_df, str(tmp_path), {"Kids' Songs": Cutoff(1, 50)}
    )
    assert run.panel.result.row_count == 1


def test_chart_type_is_inferred_from_preview_rows(spark, tmp_path):
    expected = {
        "SELECT id FROM range(0)": (0, 1, "none"),
        "SELECT string(id % 2), string(id % 3), id FROM range(6)": (2, 1, "heatmap"),
        "SELECT string(id % 2), string(id), id FROM range(9)": (2, 1, "ranked_bars"),
        "SELECT string(id % 2), string(id % 3), nullif(id % 2, 0) FROM range(6)": (
            2,
            1,
            "ranked_bars",
        ),
        "SELECT string(id < 20), string(id % 3), id FROM range(40) ORDER BY 3": (
            2,
            1,
            "ranked_bars",
        ),
        "SELECT string(id), id, id > 3 FROM range(12)": (1, 2, "grouped_bars"),
        "SELECT string(id), id, 1.5 FROM range(13)": (1, 2, "ranked_bars"),
        "SELECT id, 2 FROM range(3)": (0, 2, "column_means"),
        "SELECT DATE '2025-01-01'": (1, 0, "table"),
        "SELECT FROM": (None, None, "error"),
    }
    runs = saved_statements.run_on_view(statements(spark, *expected), str(tmp_path))
    assert [
        row[2:]
        for row in collect_sorted_tuples(saved_statements.chart_choices(spark, runs))
    ] == list(expected.values())


def test_dashboard_escapes_html_and_continues_after_panel_failure(spark, tmp_path):
    # The markup in the artist name and title is synthetic test data.
    export = write_export(
        tmp_path, [make_listing(genre="Folk", artist_name="<script>", tempo=99.123456)]
    )
    sections = [
        Section("broken", "Broken", lambda df: df.select("no_such_column"), ("genre",)),
        Section(
            "tempi",
            "Tempi",
            lambda df: df.select("artist_name", "tempo"),
            ("artist_name",),
        ),
    ]
    statements_df = statements(
        spark,
        "SELECT double('NaN') AS a, -2 AS b, int(NULL) AS c",
        "SELECT 'a'",
        title="<i>x</i>",
    )
    result = dashboard.run(
        spark, export, str(tmp_path), sections=sections, statements=statements_df
    )
    assert collect_sorted_tuples(result.summary, "panel", "status", "chart") == [
        (1, "error", None),
        (2, "ok", "ranked_bars"),
        (3, "ok", "column_means"),
        (4, "ok", "table"),
    ]
    page = Path(result.page_path).read_text("utf-8")
    assert "<script>" not in page and "<i>" not in page
    assert all(
        text in page
        for text in (
            "&lt;script&gt;",
            "<td>99.1235</td>",
            "no_such_column",
            "Not available",
        )
    )


def test_multi_page_section_prints_all_rows(spark, capsys, monkeypatch):
    monkeypatch.setattr(printing, "PAGE_ROWS", 25)
    run_sections(
        spark.range(60),
        [Section("all", "All", lambda df: df, ("id",), descending=("id",))],
    )
    assert re.findall(r"\|(\d+) *\|", capsys.readouterr().out) == [
        str(i) for i in range(59, -1, -1)
    ]


def test_read_only_statements_run_and_writes_are_rejected(spark, tmp_path):
    expected_counts = {
        f"DESCRIBE {VIEW_NAME}": 18,
        f"SHOW COLUMNS IN {VIEW_NAME}": 18,
        f"EXPLAIN SELECT * FROM {VIEW_NAME}": 1,
    }
    expected_counts |= {
        f"EXPLAIN DROP VIEW {VIEW_NAME}": 1,
        f"WITH a AS (TABLE {VIEW_NAME}) SELECT * FROM a": 1,
    }
    write_statements = [
        f"INSERT OVERWRITE DIRECTORY '{tmp_path}/written' USING csv SELECT 1",
        f"WITH a AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{tmp_path}/written' USING csv SELECT * FROM a",
        "EXECUTE IMMEDIATE 'CREATE TEMP VIEW written AS SELECT 1'",
        "EXPLAIN EXECUTE IMMEDIATE 'CREATE TEMP VIEW written AS SELECT 1'",
    ]
    runs = saved_statements.run(
        make_df(spark, [make_listing()]),
        statements(spark, *write_statements, *expected_counts),
        str(tmp_path),
    )
    assert all(
        "may only read" in run.panel.error for run in runs[: len(write_statements)]
    )
    assert [
        run.panel.result.row_count for run in runs[len(write_statements) :]
    ] == list(expected_counts.values())
    assert not (tmp_path / "written").exists() and not spark.catalog.tableExists(
        "written"
    )


def test_dashboard_renders_all_null_heatmap_and_cleans_up_scratch_tables(
    spark, tmp_path
):
    rows = [
        make_listing(
            track_id=f"{genre}{score}", genre=genre, popularity=score, valence=None
        )
        for genre in CUTOFFS
        for score in (10, 90)
    ]
    scratch_before = list_dir(spark, get_checkpoint_root(spark))
    result = dashboard.run(spark, write_export(tmp_path, rows), str(tmp_path))
    assert collect_sorted_tuples(result.summary)[3:] == [
        (4, "hit_feature_profile", "ok", 4, "heatmap", "valence", None, None)
    ]
    assert Path(result.page_path).read_text("utf-8").count('<td class="cell"') == 4
    assert set(list_dir(spark, get_checkpoint_root(spark))) <= set(scratch_before)


def test_preview_is_rendered_when_chart_fails(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dashboard, "chart_data", lambda *_: 1 / 0)
    sections = [Section("tempi", "Tempi", lambda df: df.select("genre", "tempo"))]
    export = write_export(tmp_path, [make_listing()])
    result = dashboard.run(
        spark, export, str(tmp_path), skip_models=True, sections=sections
    )
    assert collect_sorted_tuples(
        result.summary, "status", "row_count", "value_max"
    ) == [("ok", 1, 120.0)]
    page = Path(result.page_path).read_text("utf-8")
    assert "No chart. ZeroDivisionError" in page and "<td>120</td>" in page


def test_model_plot_covers_all_test_rows_without_broadcast(
    spark, tmp_path, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(
        popularity_model,
        "both_regressors",
        lambda: {"linear": linear(), "boosted": boosted(trees=2)},
    )
    rows = [
        make_listing(track_id=str(score), popularity=score, tempo=score / 10)
        for score in range(3000)
    ]
    result = dashboard.run(
        spark, write_export(tmp_path, rows), str(tmp_path), skip_queries=True
    )
    marker_counts = re.findall(
        r"([\d,]+) rows</title>", Path(result.page_path).read_text("utf-8")
    )
    (charts_dir,) = Path(result.page_path).parent.glob("model-charts-*")
    assert (
        len(marker_counts)
        <= 2 * 300
        < sum(map(int, marker_counts))
        == 2 * read_json_rows(charts_dir / "metrics")[0]["test_rows"]
    )
