"""Command-line interface: `python -m rentlens run | query | ingest | score`."""

import argparse
import difflib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rentlens.plans import workflow
from rentlens.plans.catalog import Query, discover_queries
from rentlens.session import build_session
from rentlens.settings import SettingsError, read_settings
from rentlens.sources import scrapes
from rentlens.sources.drop_folder import DEFAULT_NUM_SHARDS
from rentlens.sources.files import MAX_BATCH_BYTES
from rentlens.sources.tables import read_table, write_table
from rentlens.streaming import listings


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = read_settings(spark, args.settings)
    workflow.run_stages(spark, settings, args.stages)
    if "evaluate" in args.stages:
        read_table(spark, settings.paths.result("metrics")).show()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.query(spark, args.tables)
    (write_table(result, args.output) if args.output else result).show()


def _arrivals(
    spark: SparkSession, args: argparse.Namespace, job_path: str
) -> DataFrame:
    batch_bytes = MAX_BATCH_BYTES if args.every else None
    options = {
        name: getattr(args, name)
        for name in ("shares", "shared_levels", "settle_seconds", "follow_changes")
    }
    return scrapes.watch_scrape_folder(
        spark, args.folder, job_path, batch_bytes=batch_bytes, **options
    )


def _run_ingestion(spark: SparkSession, args: argparse.Namespace) -> None:
    listings.ingest_files(
        _arrivals(spark, args, args.landing), args.landing, args.every
    ).awaitTermination()


def _run_scoring(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = read_settings(spark, args.settings)
    model = workflow.model_folder(spark, settings).model()
    city_map = workflow.saved_city_map(spark, settings)
    stream_df = _arrivals(spark, args, args.output)
    listings.score_files(
        stream_df, model, city_map, args.output, settings.enrichment, args.every
    ).awaitTermination()


def _find_query(name: str) -> Query:
    queries = discover_queries()
    if name not in queries:
        suggestions = ", ".join(difflib.get_close_matches(name, queries, cutoff=0))
        raise argparse.ArgumentTypeError(
            f"no query is called {name}; the closest are {suggestions}"
        )
    return queries[name]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rentlens", description="Rental-market analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", help="bring the stages from scrapes to an evaluated model up to date"
    )
    run.add_argument("settings", help="a YAML settings file")
    run.add_argument(
        "--stages",
        nargs="+",
        choices=workflow.STAGE_NAMES,
        default=workflow.STAGE_NAMES,
    )
    run.set_defaults(command=_run_pipeline)

    query = subparsers.add_parser("query", help="run one of the ready-made queries")
    query.add_argument(
        "query", type=_find_query, help="its name, such as borough_rent_summary"
    )
    query.add_argument("tables", help="the folder that holds the input tables")
    query.add_argument("--output", help="where to publish the result")
    query.set_defaults(command=_run_query)

    ingest = subparsers.add_parser(
        "ingest", help="upsert the JSON files of a drop folder into a landing table"
    )
    ingest.add_argument("folder", help="the drop folder")
    ingest.add_argument("landing", help="the landing table")
    ingest.set_defaults(command=_run_ingestion)

    score = subparsers.add_parser(
        "score",
        help="price the listings of a drop folder with the model that `run` saved",
    )
    score.add_argument("settings", help="the settings file of that run")
    score.add_argument("folder", help="the drop folder")
    score.add_argument("output", help="where to append the scored rows")
    score.set_defaults(command=_run_scoring)

    for stream in (ingest, score):
        stream.add_argument(
            "--every", help="keep watching at this interval, such as '1 minute'"
        )
        stream.add_argument(
            "--shares",
            type=int,
            default=DEFAULT_NUM_SHARDS,
            help="how many tasks list the folder",
        )
        stream.add_argument(
            "--shared-levels",
            type=int,
            default=0,
            help="levels of subfolders that all tasks divide",
        )
        stream.add_argument(
            "--settle-seconds",
            type=float,
            default=0,
            help="how long a file must lie unchanged",
        )
        stream.add_argument(
            "--follow-changes",
            action="store_true",
            help="read a file again when it is replaced",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rentlens").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except (SettingsError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
