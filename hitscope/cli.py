"""Music catalogue analytics on Apache Spark. Every path may be on any file system that Spark can reach."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hitscope.analytics.catalog import control_totals, deduplicate
from hitscope.analytics.readings import get_latest_readings
from hitscope.jobs import (
    dashboard,
    intake,
    market_report,
    popularity_model,
    saved_statements,
    talent_report,
)
from hitscope.jobs.printing import print_table
from hitscope.jobs.report import run_sections
from hitscope.models.regressors import PopularityModel
from hitscope.plans import jobs, registry, streams
from hitscope.plans.ordering import report_order
from hitscope.policy import CUTOFFS, Cutoff
from hitscope.session import get_spark_session
from hitscope.sources.catalog_store import CatalogStore
from hitscope.sources.csv_exports import BACKSLASH, DOUBLED_QUOTE, read_exports

Options = argparse.Namespace

_DEFAULT_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(arguments)
    options.command(get_spark_session("hitscope", _build_settings(options)), options)


def _market_report(spark: SparkSession, options: Options) -> None:
    """Print the market report: opportunities, top songs, thresholds, hit profiles and moods."""
    _save(
        market_report.run(spark, options.csv, options.escape, _cutoffs(options)),
        options,
    )


def _talent_report(spark: SparkSession, options: Options) -> None:
    """Print the scouting report: emerging artists, almost-hits, sleepers and hit rates."""
    _save(
        talent_report.run(spark, options.csv, options.escape, _cutoffs(options)),
        options,
    )


def _intake(spark: SparkSession, options: Options) -> None:
    """Profile the data before modelling: raw rows, rows dropped by cleaning and why, and the train/test split."""
    _save(
        intake.run(spark, options.csv, options.escape, list(_cutoffs(options))), options
    )


def _train(spark: SparkSession, options: Options) -> None:
    """Train both popularity models and evaluate them on held-out rows."""
    report = popularity_model.run(
        spark, options.csv, options.output, options.escape, list(_cutoffs(options))
    )
    if options.save_models:
        for name, model in report.models.items():
            model.save(f"{options.save_models}/{name}")


def _score(spark: SparkSession, options: Options) -> None:
    """Predict the popularity of unreleased recordings with a saved model."""
    _save_or_show(
        PopularityModel.load(options.model).score(
            spark.read.parquet(options.candidates)
        ),
        options,
    )


def _dashboard(spark: SparkSession, options: Options) -> None:
    """Write an HTML page with charts of the reports, saved statements and models."""
    dashboard.run(
        spark,
        options.csv,
        options.output,
        query_limit=options.query_limit,
        skip_queries=options.skip_queries,
        skip_models=options.skip_models,
        statements=(
            spark.read.parquet(options.statements) if options.statements else None
        ),
        escape=options.escape,
        cutoffs=_cutoffs(options),
    )


def _statements(spark: SparkSession, options: Options) -> None:
    """Run saved SQL on the deduplicated catalogue and store each result or error."""
    listings = read_exports(spark, options.csv, options.escape)
    runs = saved_statements.run(
        listings,
        spark.read.parquet(options.statements),
        options.output,
        _cutoffs(options),
    )
    print_table(saved_statements.build_run_log(spark, runs))


def _publish(spark: SparkSession, options: Options) -> None:
    """Store the deduplicated catalogue for later reports."""
    store = CatalogStore(spark, options.store)
    store.publish(deduplicate(read_exports(spark, options.csv, options.escape)))
    print_table(control_totals(store.read()).orderBy("genre"))


def _merge(spark: SparkSession, options: Options) -> None:
    """Merge refreshed listings into the stored catalogue."""
    store = CatalogStore(spark, options.store)
    store.merge(get_latest_readings(spark.read.parquet(options.readings)))
    print_table(store.read().groupBy("outcome").count().orderBy("outcome"))


def _report(spark: SparkSession, options: Options) -> None:
    """Print both reports from the stored catalogue, without loading and deduplicating again."""
    sections = market_report.sections(_cutoffs(options)) + talent_report.sections(
        _cutoffs(options)
    )
    _save(run_sections(CatalogStore(spark, options.store).read(), sections), options)


def _stream(spark: SparkSession, options: Options) -> None:
    """Start or resume a streaming job."""
    job = registry.get_queries(streams)[options.name]
    _save_or_show(
        job(spark, options.data_dir, options.folder, options.interval), options
    )


def _query(spark: SparkSession, options: Options) -> None:
    """Run a built-in query on a data directory."""
    query = registry.get_queries()[options.name]
    if options.output and "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} writes no files of its own. To keep its result, use --save."
        )
    _save_or_show(
        query(spark, options.data_dir, *filter(None, [options.output])), options
    )


def _export(spark: SparkSession, options: Options) -> None:
    """Export the full result of a built-in query as CSV files in report order."""
    query = registry.get_queries()[options.name]
    records = jobs.ordered_export_job(
        spark, options.data_dir, options.output, query, options.rows
    )
    print(f"{records.count():,} records were written and read back.")


def _save(result: DataFrame, options: Options) -> None:
    if options.save:
        result.write.parquet(options.save)


def _save_or_show(result: DataFrame, options: Options) -> None:
    _save(result, options)
    if not options.save:
        print_table(
            result.orderBy(*report_order(getattr(options, "name", ""), result)),
            limit=options.rows,
        )


def _cutoffs(options: Options) -> dict[str, Cutoff]:
    return dict(options.cutoff or CUTOFFS)


def _parse_cutoff(text: str) -> tuple[str, Cutoff]:
    match = re.fullmatch(r"(.+)=(\d+),(\d+)", text)
    if match is None:
        raise argparse.ArgumentTypeError(f"{text!r} is not written like Rock=59,63")
    return match[1], Cutoff(int(match[2]), int(match[3]))


def _build_settings(options: Options) -> dict[str, str]:
    spark_conf = {
        "spark.master": options.master,
        "spark.driver.memory": options.memory,
        "spark.executor.memory": options.memory,
        "spark.sql.shuffle.partitions": options.shuffle_partitions,
        "spark.checkpoint.dir": options.checkpoint_dir,
        "spark.log.level": options.log_level,
    }
    return {key: str(value) for key, value in spark_conf.items() if value is not None}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hitscope", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    parser.add_argument("--memory", help="memory per Spark process, such as 4g")
    parser.add_argument(
        "--shuffle-partitions", type=int, metavar="N", help="partitions per shuffle"
    )
    parser.add_argument(
        "--checkpoint-dir",
        metavar="PATH",
        help="scratch space that every executor can reach",
    )
    parser.add_argument(
        "--log-level",
        default="ERROR",
        metavar="LEVEL",
        help="how much Spark itself logs",
    )
    register = partial(
        _add_command, parser.add_subparsers(required=True, metavar="COMMAND").add_parser
    )
    register(_market_report, "csv", "--backslash-escape", "--cutoff", "--save")
    register(_talent_report, "csv", "--backslash-escape", "--cutoff", "--save")
    register(_intake, "csv", "--backslash-escape", "--cutoff", "--save")
    register(_train, "csv", "output", "--backslash-escape", "--cutoff", "--save-models")
    register(_score, "model", "candidates", "--rows", "--save")
    panel_flags = ("--query-limit", "--skip-queries", "--skip-models", "--statements")
    register(
        _dashboard, "csv", "output", "--backslash-escape", "--cutoff", *panel_flags
    )
    register(
        _statements, "csv", "statements", "output", "--backslash-escape", "--cutoff"
    )
    register(_publish, "csv", "store", "--backslash-escape")
    register(_merge, "readings", "store")
    register(_report, "store", "--cutoff", "--save")
    register(
        _stream,
        "data_dir",
        "folder",
        "--interval",
        "--rows",
        "--save",
        names=registry.get_queries(streams),
    )
    register(
        _query, "data_dir", "--rows", "--save", "--output", names=registry.get_queries()
    )
    register(_export, "data_dir", "output", "--rows", names=registry.get_queries())
    return parser


def _add_command(
    add_parser: Callable, command: Callable, *arguments: str, names: dict | None = None
) -> None:
    """Register a function as a subcommand named after it. With ``names``, the first argument selects a query."""
    parser = add_parser(
        command.__name__.strip("_").replace("_", "-"),
        help=command.__doc__,
        description=command.__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(command=command)
    if names:
        parser.add_argument(
            "name", choices=names, metavar="name", help="one of the names below"
        )
        parser.epilog = "\n".join(
            f"{name:32}{inspect.getdoc(query)}" for name, query in names.items()
        )
    for argument in arguments:
        parser.add_argument(argument, **_ARGUMENTS[argument])


_ARGUMENTS = {
    "csv": {"help": "a file, folder or glob of CSV exports"},
    "data_dir": {"help": "a folder of NAME.parquet tables"},
    "store": {"help": "the folder of the stored catalogue"},
    "readings": {"help": "a Parquet table of refreshed listings"},
    "statements": {"help": "a Parquet table of saved statements"},
    "model": {"help": "a model that train has saved"},
    "candidates": {"help": "a Parquet table of unreleased recordings"},
    "output": {"help": "the folder in which each run makes a folder of its own"},
    "folder": {"help": "where the stream keeps its progress and its tables"},
    "--backslash-escape": {
        "dest": "escape",
        "action": "store_const",
        "const": BACKSLASH,
        "default": DOUBLED_QUOTE,
        "help": "a quote inside a field follows a backslash instead of being doubled",
    },
    "--cutoff": {
        "action": "append",
        "type": _parse_cutoff,
        "metavar": "GENRE=ALMOST,HIT",
        "help": "a genre to cover instead of the usual ones, with its least almost-hit and hit popularity; repeatable",
    },
    "--save": {
        "metavar": "PATH",
        "help": "write the whole result as a new Parquet table",
    },
    "--rows": {
        "type": int,
        "default": _DEFAULT_DISPLAY_ROWS,
        "metavar": "N",
        "help": "how many of the first rows to print",
    },
    "--output": {
        "metavar": "PATH",
        "help": "a lasting folder for the pages, models or tables that a job writes",
    },
    "--save-models": {"metavar": "PATH", "help": "a new folder for both models"},
    "--query-limit": {
        "type": int,
        "default": dashboard.QUERY_LIMIT,
        "metavar": "N",
        "help": "report sections to show",
    },
    "--skip-queries": {"action": "store_true", "help": "show only the models"},
    "--skip-models": {"action": "store_true", "help": "show only the queries"},
    "--statements": {
        "metavar": "PATH",
        "help": "also show this Parquet table of saved statements",
    },
    "--interval": {"help": 'keep running, with a batch every "1 minute" or the like'},
}
