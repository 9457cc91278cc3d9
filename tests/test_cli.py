"""In-process tests for the command-line interface."""

import pytest

from hitscope import cli
from hitscope.plans import registry
from hitscope.sources.catalog_store import CatalogStore
from tests.catalogues import make_listing, make_reading, write_export, write_data_dir
from tests.helpers import assert_matches_sql, collect_sorted_tuples


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run_command(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def export(tmp_path):
    return write_export(
        tmp_path,
        [
            make_listing(track_id="a", artist_name='The "Q", Jr.', popularity=90),
            make_listing(),
        ],
    )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert set(registry.get_queries()) <= set(capsys.readouterr().out.split())


def test_query_prints_or_saves_result(spark, run, data_dirs, tmp_path):
    assert "unique_tracks" in run("query", "catalog_counts", data_dirs["sf0.001"])
    run("query", "dedup_tracks", data_dirs["sf0.001"], "--save", tmp_path / "result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        "dedup_tracks",
        data_dirs["sf0.001"],
    )


def test_reports_respect_escape_option(run, export):
    assert 'The "Q", Jr.' in run("talent-report", export)
    assert "|Hit" not in run("market-report", export, "--backslash-escape")


def test_report_accepts_custom_genre_cutoffs(spark, run, tmp_path):
    genre = "Brass, Pipes & Drums"
    export_path = write_export(
        tmp_path,
        [make_listing(), make_listing(track_id="b", genre=genre, popularity=60)],
    )
    run("publish", export_path, tmp_path / "store")
    run(
        "report",
        tmp_path / "store",
        "--cutoff",
        f"{genre}=31,40",
        "--save",
        tmp_path / "cells",
    )
    cells_df = spark.read.parquet(str(tmp_path / "cells")).filter(
        "column_name IN ('genre', 'hit_status')"
    )
    assert set(collect_sorted_tuples(cells_df, "text_value")) == {
        (genre,),
        ("R&B",),
        ("Hit",),
        ("Real Hit",),
    }


@pytest.mark.parametrize(
    ("options", "sections"), [(["--query-limit", 1], 1), (["--skip-queries"], 0)]
)
def test_dashboard_options_control_section_count(
    run, export, tmp_path, options, sections
):
    run("dashboard", export, tmp_path / "out", "--skip-models", *options)
    (index_path,) = tmp_path.glob("out/*/index.html")
    assert index_path.read_text("utf-8").count("<section>") == sections


def test_saved_statements_are_logged(run, export, data_dirs, tmp_path):
    stdout = run(
        "statements",
        export,
        f"{data_dirs['sf0.001']}/saved_statements.parquet",
        tmp_path / "out",
    )
    assert "|ok" in stdout and "|error " in stdout


def test_publish_merge_and_report(spark, run, export, tmp_path):
    write_data_dir(
        tmp_path / "data",
        {"track_refreshes": [make_reading(1, 0, track_id="a", popularity=7)]},
    )
    run("publish", export, tmp_path / "store")
    run("merge", tmp_path / "data" / "track_refreshes.parquet", tmp_path / "store")
    stored_df = CatalogStore(spark, str(tmp_path / "store")).read()
    assert collect_sorted_tuples(stored_df, "track_id", "popularity", "outcome") == [
        ("a", 7, "updated"),
        ("t", 50, "kept"),
    ]
    assert "|HAPPY-ENERGETIC|28.5 " in run("report", tmp_path / "store")


def test_train_then_score(spark, run, data_dirs, tmp_path):
    rows = [
        make_listing(track_id=str(i), energy=i / 100, popularity=i) for i in range(100)
    ]
    candidates_path = f"{data_dirs['sf0.001']}/candidate_tracks.parquet"
    run(
        "train",
        write_export(tmp_path, rows),
        tmp_path / "out",
        "--save-models",
        tmp_path / "models",
    )
    run(
        "score",
        tmp_path / "models" / "linear",
        candidates_path,
        "--save",
        tmp_path / "scores",
    )
    scores_df = spark.read.parquet(str(tmp_path / "scores")).join(
        spark.read.parquet(candidates_path), "candidate_id"
    )
    energies, predictions = zip(
        *collect_sorted_tuples(scores_df.filter("scored"), "energy", "prediction"),
        strict=True,
    )
    assert predictions == pytest.approx([100 * energy for energy in energies], abs=0.5)


def test_stream_writes_checkpoint_to_given_directory(run, data_dirs, tmp_path):
    assert "HAPPY-ENERGETIC" in run(
        "stream", "stream_current_moods", data_dirs["sf0.001"], tmp_path
    )
    assert (tmp_path / "progress" / "commits" / "0").exists()


def test_query_is_printed_and_exported_in_report_order(run, data_dirs, tmp_path):
    stdout = run("query", "catalog_ranking", data_dirs["sf0.001"], "--rows", 60)
    assert [line.split("|")[4].strip() for line in stdout.splitlines()[3:-2]] == [
        str(rank) for rank in range(1, 61)
    ]
    assert run(
        "export", "catalog_ranking", data_dirs["sf0.001"], tmp_path, "--rows", 60
    ).startswith(stdout)
    assert list(tmp_path.glob("*/*.csv"))


def test_job_writes_to_output_directory(run, data_dirs, tmp_path):
    run("query", "saved_statements_job", data_dirs["sf0.001"], "--output", tmp_path)
    assert list(tmp_path.glob("statements-*/log"))
    with pytest.raises(SystemExit, match="writes no files"):
        run("query", "catalog_counts", data_dirs["sf0.001"], "--output", tmp_path)
