"""Tests that streaming results match batch results regardless of micro-batch boundaries, ordering and restarts."""

from pathlib import Path

import numpy as np
import pytest

from hitscope.operators.materialize import create_local_df
from hitscope.plans import streams
from hitscope.sources.tables import stream_table
from hitscope.streaming.ingest import CsvIngest
from hitscope.streaming.sinks import UpsertTable, RunningTotals
from tests import catalogues
from tests.catalogues import (
    append_parquet_file,
    csv_line,
    make_csv_lines,
    make_listing,
    write_data_dir,
)
from tests.helpers import (
    connect_duckdb,
    make_df,
    run_reference_sql,
    collect_sorted_tuples,
)
from tests.solvers import Design, rms


@pytest.fixture(scope="module")
def tables():
    return catalogues.make_edge_case_tables()


def delete_last_commit(stream_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = stream_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def test_streaming_ingest_parses_valid_lines_and_quarantines_malformed_lines_verbatim(
    spark, tmp_path
):
    # The input lines are synthetic; the second is intentionally truncated.
    row = make_listing(track_name='A "B", C')
    data_dir = write_data_dir(tmp_path / "data", {})
    job = CsvIngest(spark, str(tmp_path / "stream"))
    query = job.start(
        stream_table(spark, str(data_dir), "track_csv_lines"),
        interval="100 milliseconds",
    )
    try:
        append_parquet_file(
            data_dir,
            "track_csv_lines",
            make_csv_lines("a.csv", [csv_line(row), " Pop,Cut ", "  "]),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.listings()) == [
        (*values, "a.csv") for values in collect_sorted_tuples(make_df(spark, [row]))
    ]
    assert collect_sorted_tuples(job.quarantine()) == [
        ("a.csv", 3, " Pop,Cut ", "too_few_fields", None)
    ]


def test_candidates_are_scored_exactly_once_with_initial_model_across_restarts(
    spark, tables, tmp_path
):
    initial_candidates = tables["candidate_tracks"][:100]
    new_candidates = tables["candidate_tracks"][100:]
    data_dir = write_data_dir(
        tmp_path / "data",
        {"tracks": tables["tracks"], "candidate_tracks": initial_candidates},
    )
    design = Design(run_reference_sql("model_rows", str(data_dir)))
    streams.stream_score_candidates(spark, str(data_dir), str(tmp_path / "stream"))

    delete_last_commit(tmp_path / "stream")
    append_parquet_file(data_dir, "tracks", [make_listing(popularity=0)] * 5000)
    append_parquet_file(data_dir, "candidate_tracks", new_candidates)
    scores = streams.stream_score_candidates(
        spark, str(data_dir), str(tmp_path / "stream")
    ).toPandas()

    scores = scores.sort_values("candidate_id", ignore_index=True)
    candidates = (
        connect_duckdb(str(data_dir))
        .execute(
            "SELECT *, duration_ms / 1000 AS duration_s FROM candidate_tracks ORDER BY 1"
        )
        .df()
    )
    with np.errstate(invalid="ignore"):
        expected_predictions = design.predict(candidates, design.elastic_net())
    assert list(scores.candidate_id) == list(candidates.candidate_id)
    assert (
        list(scores.scored)
        == list(scores.prediction.notna())
        == list(np.isfinite(expected_predictions))
    )
    assert (
        rms((scores.prediction - expected_predictions)[scores.scored])
        < 0.002 * design.y.std()
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (UpsertTable, [(None, 4), ("even", 4), ("odd", 3)]),
        (RunningTotals, [(None, 10), ("even", 6), ("odd", 4)]),
    ],
)
def test_batch_replay_is_idempotent_across_compactions(spark, tmp_path, kind, expected):
    table = kind(
        spark, str(tmp_path), "key string, value bigint", ["key"], max_versions=2
    )
    assert collect_sorted_tuples(table.read()) == []
    for batch_id in (0, 1, 1, 2, 2, 3, 3, 4):
        table.apply(
            create_local_df(
                spark,
                [(None, batch_id), ("odd" if batch_id % 2 else "even", batch_id)],
                table.schema,
            ),
            batch_id,
        )
    assert collect_sorted_tuples(table.read()) == expected
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 2
