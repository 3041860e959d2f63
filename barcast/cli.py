"""Run forecasting jobs on Spark. The cluster and its settings come from spark-submit."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barcast.models.forest import RandomForest
from barcast.operators.folds import WalkForward
from barcast.operators.watchlist import DEFAULT_END, DEFAULT_START
from barcast.plans.backtest import walk_forward_backtest
from barcast.plans.forecast_run import ForecastRun
from barcast.plans.saved_models import score_bars, train_models
from barcast.queries.catalog import QUERIES
from barcast.session import get_session
from barcast.sinks.files import write_table
from barcast.sources.tables import BATCH_BYTES, SCHEMAS, read_parquet, stream_table
from barcast.streaming.bars import (
    CleanBars,
    FeedHealth,
    LatestIndicators,
    MonthlyNaiveErrors,
)
from barcast.streaming.forecasts import RunningErrors
from barcast.streaming.ingest import ExportIngest, ResponseIngest
from barcast.workspace import create_small_dataframe

_STREAMING_JOBS = {
    "responses": ResponseIngest,
    "exports": ExportIngest,
    "bars": CleanBars,
    "indicators": LatestIndicators,
    "naive-errors": MonthlyNaiveErrors,
    "feed-health": FeedHealth,
    "forecast-errors": RunningErrors,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv``, run the selected subcommand and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is _run and (conflict := _find_option_conflict(options)):
        parser.error(conflict)
    try:
        options.command(get_session(), options).show(truncate=False)
    except ValueError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    run = ForecastRun(
        options.output, _build_folds(options), _build_forest(options), options.snapshots
    )
    if options.mode == "csv":
        if options.input.rstrip("/").endswith(".parquet"):
            return run.from_csv(read_parquet(spark, options.input), options.strict)
        return run.from_csv_folder(
            spark, options.input, *options.symbols, strict=options.strict
        )
    source_df = read_parquet(spark, options.input)
    watchlist_df = _load_watchlist(spark, options)
    if options.mode == "api":
        return run.from_api(source_df, watchlist_df, options.strict)
    index_bars_df = (
        read_parquet(spark, options.index_bars) if options.index_bars else None
    )
    return run.from_stored_bars(source_df, watchlist_df, index_bars_df, options.strict)


def _backtest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    raw_df = read_parquet(spark, options.input)
    return walk_forward_backtest(
        raw_df, options.output, _build_folds(options), _build_forest(options)
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    raw_df = read_parquet(spark, options.input)
    return train_models(raw_df, options.cut_off, options.models, _build_forest(options))


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return score_bars(
        read_parquet(spark, options.input), options.models, options.output
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result_df = QUERIES[options.name](spark, options.tables)
    return (
        write_table(result_df, f"{options.output}/{options.name}")
        if options.output
        else result_df
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = _STREAMING_JOBS[options.job](spark, options.output)
    stream_df = stream_table(spark, options.tables, job.source, options.batch_size)
    if options.every is None:
        return job.catch_up(stream_df)
    job.start(stream_df, processingTime=options.every).awaitTermination()
    return job.result()


def _load_watchlist(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.watchlist:
        return read_parquet(spark, options.watchlist)
    scope = (str(options.start_date), str(options.end_date), options.index_code)
    rows = [(symbol, *scope) for symbol in dict.fromkeys(options.symbols)]
    return create_small_dataframe(spark, rows, SCHEMAS["watchlist"])


def _build_folds(options: argparse.Namespace) -> WalkForward:
    return WalkForward(
        options.folds or None, options.first_train_rows, options.test_rows
    )


def _build_forest(options: argparse.Namespace) -> RandomForest:
    return RandomForest(
        options.trees, options.max_depth, options.min_leaf_rows, options.seed
    )


def _find_option_conflict(options: argparse.Namespace) -> str | None:
    """Validate the ``run`` options so none is silently ignored; return an error message or None."""
    scope = (options.start_date, options.end_date, options.index_code)
    has_custom_scope = scope != (DEFAULT_START, DEFAULT_END, None)
    if options.mode == "csv":
        if options.snapshots:
            return "csv mode writes no snapshots"
        is_valid = not (
            has_custom_scope or options.watchlist or len(options.symbols) > 1
        )
        return (
            None
            if is_valid
            else "csv mode takes no dates, index, watchlist or second symbol"
        )
    if options.watchlist and has_custom_scope:
        return "a watchlist brings its own dates and indexes"
    if not options.symbols and not options.watchlist:
        return f"{options.mode} mode needs --symbols or --watchlist"
    if options.mode == "stored" and options.index_code and not options.index_bars:
        return "--index-code needs --index-bars in stored mode"
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", help="the whole job: clean, backtest, report and chart"
    )
    run.set_defaults(command=_run)
    run.add_argument("--mode", required=True, choices=("api", "csv", "stored"))
    run.add_argument(
        "--input", required=True, help="a Parquet table, or CSV files in csv mode"
    )
    symbol_group = run.add_mutually_exclusive_group()
    symbol_group.add_argument(
        "--watchlist", help="a Parquet table of symbols, dates and indexes"
    )
    symbol_group.add_argument(
        "--symbols", nargs="+", default=[], help="in csv mode, the files' symbol"
    )
    run.add_argument("--start-date", type=date.fromisoformat, default=DEFAULT_START)
    run.add_argument("--end-date", type=date.fromisoformat, default=DEFAULT_END)
    run.add_argument("--index-code", help="the control index of --symbols")
    run.add_argument(
        "--index-bars", help="a Parquet table of index bars, for stored mode"
    )
    run.add_argument(
        "--strict", action="store_true", help="fail on a bad response, file or date"
    )
    run.add_argument(
        "--snapshots", help="a folder for the CSV snapshots, apart from the reports"
    )
    _add_backtest_options(run)

    backtest = subparsers.add_parser(
        "backtest", help="backtest every symbol of the stored bars"
    )
    backtest.set_defaults(command=_backtest)
    backtest.add_argument("--input", required=True, help="a Parquet table of bars")
    _add_backtest_options(backtest)

    train = subparsers.add_parser(
        "train", help="fit every symbol's models and store them"
    )
    train.set_defaults(command=_train)
    train.add_argument("--input", required=True, help="a Parquet table of bars")
    train.add_argument(
        "--cut-off", required=True, type=date.fromisoformat, help="the last day"
    )
    train.add_argument("--models", required=True, help="the folder for the models")
    _add_forest_options(train)

    score = subparsers.add_parser(
        "score", help="forecast from the later bars with stored models"
    )
    score.set_defaults(command=_score)
    score.add_argument("--input", required=True, help="a Parquet table of bars")
    score.add_argument(
        "--models", required=True, help="a folder that train has written"
    )
    score.add_argument("--output", required=True, help="the folder for the forecasts")

    query = subparsers.add_parser(
        "query",
        help="run one ready-made query on a folder of tables",
        epilog="\n".join(
            f"{name}\n    {job.__doc__}" for name, job in sorted(QUERIES.items())
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.set_defaults(command=_query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="listed below"
    )
    query.add_argument("--tables", required=True)
    query.add_argument("--output", help="store the result under this folder")

    stream = subparsers.add_parser("stream", help="keep tables current as files arrive")
    stream.set_defaults(command=_stream)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("--tables", required=True)
    stream.add_argument(
        "--output", required=True, help="the job's tables and checkpoint"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--batch-size", type=int, default=BATCH_BYTES, help="in input bytes"
    )
    return parser


def _add_backtest_options(parser: argparse.ArgumentParser) -> None:
    defaults = WalkForward()
    parser.add_argument(
        "--output", required=True, help="the folder for tables and reports"
    )
    parser.add_argument(
        "--folds", type=int, default=defaults.max_folds, help="0 for all history"
    )
    parser.add_argument(
        "--first-train-rows", type=int, default=defaults.first_train_rows
    )
    parser.add_argument("--test-rows", type=int, default=defaults.test_rows)
    _add_forest_options(parser)


def _add_forest_options(parser: argparse.ArgumentParser) -> None:
    defaults = RandomForest()
    parser.add_argument("--trees", type=int, default=defaults.trees)
    parser.add_argument("--max-depth", type=int, default=defaults.max_depth)
    parser.add_argument("--min-leaf-rows", type=int, default=defaults.min_leaf_rows)
    parser.add_argument("--seed", type=int, default=defaults.seed)
