"""Queries that read and ingest API responses, CSV exports and stored bars."""

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.watchlist import requested_index_bars, watched_bars
from barcast.plans.ingest import BarStore, import_files, ingest_responses
from barcast.queries import inputs
from barcast.sinks.snapshots import snapshot_manifest, write_snapshots
from barcast.sources import csv_exports
from barcast.sources.api_responses import (
    decoded_items,
    distinct_calls,
    rejected_responses,
    unpack_responses,
)
from barcast.sources.tables import read_table
from barcast.workspace import new_folder


def decode_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the items of all valid API responses into typed bars."""
    calls_df = distinct_calls(read_table(spark, tables, "api_responses"))
    return decoded_items(unpack_responses(calls_df)).drop("fetched_at")


def response_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the API responses that need a retry, with their rejection reasons."""
    return rejected_responses(
        unpack_responses(read_table(spark, tables, "api_responses"))
    )


def ingest_api_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest logged API responses, writing one stock or index bar per symbol and day."""
    responses_df = read_table(spark, tables, "api_responses")
    ingested = ingest_responses(responses_df, new_folder(spark, "api-bars"))
    return ingested.stocks.unionByName(ingested.indexes)


def scan_csv_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each CSV line's bar fields as strings, mapping columns by its file's header."""
    return csv_exports.scan_lines(read_table(spark, tables, "csv_files"))


def coerce_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Cast each CSV line's measures to numbers and count the invalid values."""
    return csv_exports.coerce_measures(scan_csv_bars(spark, tables))


def validate_csv_files(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each CSV export for import, reporting missing columns and invalid dates."""
    return csv_exports.validate_files(_read_typed_lines(spark, tables))


def csv_extra_features(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the extra columns of each valid export and flag those usable as features."""
    return csv_exports.profile_extras(
        csv_exports.kept_lines(_read_typed_lines(spark, tables))
    )


def import_csv_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Import valid CSV exports, writing one typed bar per export and day."""
    imported = import_files(
        read_table(spark, tables, "csv_files"), new_folder(spark, "csv-bars")
    )
    return imported.bars.drop("received_at", "extras")


def upsert_bar_store(spark: SparkSession, tables: str) -> DataFrame:
    """Initialize the store with downloaded bars, upsert the exports and return the outcomes."""
    store = BarStore(spark, new_folder(spark, "bar-store"))
    initial_load_no = store.start_from(inputs.bars(spark, tables))
    store.merge_files(read_table(spark, tables, "csv_files"))
    return store.outcomes_since(initial_load_no)


def scan_stock_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Return bars for watchlist symbols, filtered to each symbol's date range."""
    return watched_bars(
        inputs.bars(spark, tables), inputs.read_typed_watchlist(spark, tables)
    )


def scan_index_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Return the watchlist's control index bars, with the number of symbols requiring each."""
    return requested_index_bars(
        inputs.index_bars(spark, tables), inputs.read_typed_watchlist(spark, tables)
    )


def write_bar_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Write one CSV snapshot per symbol and read the files back to build a manifest."""
    output_dir = new_folder(spark, "snapshots")
    write_snapshots(inputs.bars(spark, tables), output_dir)
    return snapshot_manifest(spark, output_dir).drop("path")


def _read_typed_lines(spark: SparkSession, tables: str) -> DataFrame:
    return csv_exports.typed_lines(read_table(spark, tables, "csv_files"))
