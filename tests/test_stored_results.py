"""Tests for jobs that persist songs, track histories and CSV exports. All test data is synthetic."""

import csv
import random
from datetime import datetime
from pathlib import Path

import pytest

from hitscope.analytics.history import get_versions_as_of
from hitscope.jobs.printing import print_table
from hitscope.jobs.stored_tables import TrackHistory, publish_songs
from hitscope.operators.materialize import create_local_df
from hitscope.plans import jobs
from hitscope.sources.ordered_csv import write_ordered_csv, read_ordered_csv
from tests.catalogues import make_listing, make_reading
from tests.helpers import make_df, get_physical_plan, collect_sorted_tuples


def test_publish_songs_links_tracks_transitively_and_overwrites_on_rerun(
    spark, tmp_path
):
    rows = [
        make_listing(track_id="c", track_name=" One ", popularity=10),
        make_listing(track_id="b", track_name="One", popularity=30),
        make_listing(track_id="b", track_name="Uno", popularity=99, genre="Rap"),
        make_listing(track_id="a", track_name="Uno", popularity=None),
        make_listing(track_id="d", track_name="one", popularity=None),
    ]
    publish_songs(make_df(spark, [make_listing(track_id="gone")]), str(tmp_path))
    assert collect_sorted_tuples(
        publish_songs(make_df(spark, rows), str(tmp_path))
    ) == [
        ("a", "a", 3, None, 20.0, False),
        ("b", "a", 3, 30, 20.0, True),
        ("c", "a", 3, 10, 20.0, False),
        ("d", "d", 1, None, None, True),
    ]


def test_late_arriving_readings_split_and_merge_history_versions(spark, tmp_path):
    history = TrackHistory(spark, str(tmp_path))

    def merge_and_collect(*readings):
        history.merge(make_df(spark, readings, "track_refreshes"))
        return collect_sorted_tuples(
            history.read(),
            "track_id",
            "version_no",
            "popularity",
            "reading_count",
            "popularity_change",
        )

    unchanged_version = ("u", 1, 50, 1, None)
    assert merge_and_collect(
        make_reading(1, 0), make_reading(2, 4), make_reading(3, 0, track_id="u")
    ) == [("t", 1, 50, 2, None), unchanged_version]
    split_versions = [
        ("t", 1, 50, 1, None),
        ("t", 2, 60, 1, 10),
        ("t", 3, 50, 1, -10),
        unchanged_version,
    ]
    assert (
        merge_and_collect(make_reading(4, 2, popularity=60), make_reading(1, 0))
        == split_versions
    )
    assert collect_sorted_tuples(
        get_versions_as_of(history.read(), datetime(2025, 1, 3)),
        "track_id",
        "popularity",
    ) == [("t", 60), ("u", 50)]
    assert merge_and_collect(make_reading(5, 2), make_reading(0, 4, popularity=1)) == [
        ("t", 1, 50, 3, None),
        unchanged_version,
    ]


def test_ordered_csv_round_trip_preserves_order_and_values(spark, tmp_path, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "#",
        "null",
        "🎶\t",
    ]
    rows = [
        (index, text, index / 7, [0.5, index]) for index, text in enumerate(texts * 5)
    ]
    df = create_local_df(
        spark,
        random.Random(1).sample(rows, len(rows)),
        "no int, text string, x double, xs array<double>",
    )
    write_ordered_csv(df.limit(3), ["no"], str(tmp_path))
    path = write_ordered_csv(df.repartition(3), ["no"], str(tmp_path))
    assert collect_sorted_tuples(read_ordered_csv(spark, path, df.schema)) == [
        (row[0] + 1, *row) for row in rows
    ]

    part_files = sorted(Path(path).glob("*.csv"))
    records = []
    for part_file in part_files:
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            records += [
                (int(record["no"]), record["text"])
                for record in csv.DictReader(csv_file)
            ]
    assert len(part_files) > 1 and records == [(row[0], row[1] or "") for row in rows]


@pytest.mark.parametrize("offsets_fit", [True, False])
def test_records_are_numbered_in_file_order_without_global_sort(
    spark, tmp_path, request, stored_plans, offsets_fit
):
    if not offsets_fit:
        request.getfixturevalue("nothing_is_small")
    rng, values = random.Random(1), []
    for file_index, row_count in enumerate([0, 3, 1, 40, 0, 7] * 5):
        file_values = rng.choices(range(9), k=row_count)
        (tmp_path / f"part-{file_index:05d}.csv").write_text(
            "".join(f"{value}\n" for value in ["value", *file_values])
        )
        values += file_values
    records_df = read_ordered_csv(
        spark, str(tmp_path), create_local_df(spark, [], "value int").schema
    )
    assert collect_sorted_tuples(records_df) == list(enumerate(values, 1))
    assert not any("rangepartitioning" in plan for plan in stored_plans)


@pytest.mark.parametrize(("size", "printed_rows"), [(0, 2), (6, 0), (6, 5), (6, 6)])
def test_export_prints_and_returns_nulls_and_duplicates_in_order(
    spark, tmp_path, capsys, size, printed_rows
):
    rows = [
        (None, None),
        (None, "a"),
        (1, None),
        (1, ""),
        (2, ' "b",\n'),
        (2, ' "b",\n'),
    ][:size]
    df = create_local_df(spark, rows[::-1], "place int, text string").repartition(3)
    print_table(df.orderBy("place", "text"), limit=printed_rows)
    expected_output = capsys.readouterr().out
    records_df = jobs.ordered_export_job(
        spark, "", str(tmp_path), lambda *_: df, printed_rows
    )
    assert capsys.readouterr().out.startswith(f"{expected_output}Export: ")
    assert collect_sorted_tuples(records_df) == [
        (record_no, *row) for record_no, row in enumerate(rows, 1)
    ]


def test_export_preview_pushes_down_record_number_filter(
    spark, data_dirs, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        jobs, "print_table", lambda df, limit: plans.append(get_physical_plan(df))
    )
    jobs.ordered_export_job(spark, data_dirs["sf0.001"], str(tmp_path), printed_rows=5)
    assert "LessThanOrEqual(record_no,6)" in plans[0]
