"""Streams that maintain the listing tables. Arrival order, duplicates, replays and restarts do not affect results."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentlens.ml import trees
from rentlens.plans.cleaning import only_usable, typed_sightings
from rentlens.plans.enrichment import DEFAULT_RULES, CityMap, enrich
from rentlens.plans.ingest import LandingTable
from rentlens.schemas import SCRAPE_ORDER_COLUMNS
from rentlens.session import cached
from rentlens.settings import EnrichmentRules
from rentlens.sources import scrapes
from rentlens.sources.keyed import UpsertTable
from rentlens.sources.problems import log_problems
from rentlens.streaming.batches import BatchId, start_foreach_batch

_SCORE_KEY_COLUMNS = [*SCRAPE_ORDER_COLUMNS, "borough_id", "zone_id"]


def get_file_reports_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of each file's latest status and record counts from `ingest_files` or `score_files` for `path`."""
    return UpsertTable(spark, f"{path}_files", ["file_name"])


@contextmanager
def _parse_and_report_files(
    files: DataFrame, path: str, batch: BatchId
) -> Iterator[DataFrame]:
    """Parse a batch of files once, upsert their file reports and yield their records."""
    with cached(scrapes.parse_files(scrapes.opened(files))) as parsed:
        report = scrapes.file_report(parsed)
        get_file_reports_table(files.sparkSession, path).upsert(report, batch=batch)
        log_problems(scrapes.problems(report))
        yield scrapes.sightings(parsed)


def ingest_files(
    file_stream: DataFrame, landing_path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of scrape files, or their file listing, into the landing table, and report invalid files.

    A corrupt file loads no records, so it can be redelivered intact. Redelivering a valid file does not delete its
    earlier records: old and new records are ranked together by position, and the new record wins a tie.
    """

    def ingest_batch(files: DataFrame, batch: BatchId) -> None:
        with _parse_and_report_files(files, landing_path, batch) as sightings:
            LandingTable(files.sparkSession, landing_path).load_batch(sightings, batch)

    return start_foreach_batch(
        file_stream, ingest_batch, f"{landing_path}/_progress", interval
    )


def _get_first_sightings_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, ["id"], SCRAPE_ORDER_COLUMNS, keep_first=True)


def start_cleaning_stream(
    sightings: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally maintain the cleaned table at `path`, matching a batch cleaning of all sightings so far.

    The table also retains invalid first sightings, so that a later duplicate cannot reintroduce their IDs.
    """

    def upsert_batch(batch_df: DataFrame, batch: BatchId) -> None:
        _get_first_sightings_table(batch_df.sparkSession, path).upsert(
            batch_df, batch=batch
        )

    return start_foreach_batch(
        typed_sightings(sightings), upsert_batch, f"{path}/_progress", interval
    )


def read_cleaned_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read the cleaned listings maintained by `start_cleaning_stream`."""
    return only_usable(_get_first_sightings_table(spark, path).read()).drop(
        *SCRAPE_ORDER_COLUMNS
    )


def _get_scores_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, _SCORE_KEY_COLUMNS, keep_first=True)


def _score_and_upsert_batch(
    model: trees.TreeModel,
    city: CityMap,
    path: str,
    rules: EnrichmentRules,
    arrived: DataFrame,
    batch: BatchId,
) -> None:
    scored = trees.predict(
        model, enrich(only_usable(typed_sightings(arrived)), city, rules)
    )
    scores_table = _get_scores_table(arrived.sparkSession, path)
    # Deduplicate last, so that only the projected columns are shuffled.
    with cached(
        scored.select(*_SCORE_KEY_COLUMNS, "id", "price", "predicted")
    ) as batch_scores:
        existing_scores = (
            scores_table.read_keys(batch_scores)
            if scores_table.exists()
            else batch_scores.limit(0)
        )
        scores_table.upsert(
            batch_scores.join(existing_scores, _SCORE_KEY_COLUMNS, "left_anti"),
            batch=batch,
        )


def score_sightings(
    sightings: DataFrame,
    model: trees.TreeModel,
    city: CityMap,
    path: str,
    rules: EnrichmentRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean, enrich and predict a price for each incoming sighting, and write it exactly once to the table at `path`."""
    return start_foreach_batch(
        sightings,
        partial(_score_and_upsert_batch, model, city, path, rules),
        f"{path}/_progress",
        interval,
    )


def score_files(
    file_stream: DataFrame,
    model: trees.TreeModel,
    city: CityMap,
    path: str,
    rules: EnrichmentRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Like `score_sightings`, for scrape files or their file listing. Large files are split and invalid ones reported."""

    def score_batch(files: DataFrame, batch: BatchId) -> None:
        with _parse_and_report_files(files, path, batch) as sightings:
            _score_and_upsert_batch(model, city, path, rules, sightings, batch)

    return start_foreach_batch(file_stream, score_batch, f"{path}/_progress", interval)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the scores committed by `score_sightings` or `score_files`."""
    return _get_scores_table(spark, path).read()
