"""Jobs bringing expenses in: API answers, history upserts and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recurra.operators import merging
from recurra.session import new_work_dir
from recurra.sources import csv_history, responses, sinks
from recurra.sources.tables import expense_history, history_records, read_table
from recurra.sources.versions import HistoryTable


def classified_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.classify(read_table(spark, folder, "expense_responses"))


def parsed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The classified answers with their parsed expenses, written once for jobs that use them twice."""
    c = classified_responses(spark, folder).select("fetch_id", "fetched_at", "outcome", "items")
    return sinks.materialise(c, "responses_parsed")


def ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Flat expense rows from every accepted API answer; rejected answers are quarantined."""
    c = parsed_responses(spark, folder)
    sinks.materialise(responses.quarantine(c), "responses_quarantine")
    flat = responses.flatten(c).select(*responses.FLAT_COLUMNS)
    return sinks.materialise(flat, "responses_flat")


def response_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return responses.quality_report(classified_responses(spark, folder))


def refresh_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merges the fetched expenses into the history by id, as the next version of the history in ``target``.

    Jobs that are given that folder read the new version from then on. To replace the history of
    ``folder`` itself, name it as target; by default the version goes to a new folder below the work root.
    """
    target = target or new_work_dir(spark, "history")
    c = parsed_responses(spark, folder)
    sinks.materialise(responses.quarantine(c), "responses_quarantine")
    rows = history_records(spark, folder).unionByName(merging.fetched(responses.flatten(c)))
    HistoryTable(spark, target).replace(merging.latest(rows))
    return expense_history(spark, target)


def expense_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each expense, stored or fetched, with the time in which it counted."""
    fetched = merging.fetched(responses.flatten(classified_responses(spark, folder)))
    return merging.timeline(history_records(spark, folder).unionByName(fetched))


def csv_history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows from the CSV bodies of stored history exports."""
    return csv_history.parse_bodies(read_table(spark, folder, "history_files"))


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the history as CSV files and reads it back with an explicit schema."""
    path = new_work_dir(spark, "history_csv")
    csv_history.write_history_csv(expense_history(spark, folder), path)
    return csv_history.read_history_csv(spark, path)
