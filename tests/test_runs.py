"""End-to-end tests for CLI and library runs and their output files."""

import json
import math

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pytest import approx

from barcast.cli import main
from barcast.operators.features import FEATURES
from tests.brute_force import errors, iter_folds, predict_linear
from tests.odd_rows import make_csv_export
from tests.support import (
    CSV_HEADER,
    make_dataframe,
    run_sql_query,
    generate_random_walk,
)

REPORTS = (
    "metrics_by_fold",
    "metrics_summary",
    "feature_importance",
    "predictions_last_fold",
)


def compute_sql_features(spark, data_dir, bars):
    pq.write_table(
        make_dataframe(spark, bars, "daily_bars").toArrow(),
        data_dir / "daily_bars.parquet",
    )
    return (
        run_sql_query("feature_table", str(data_dir))
        .to_pandas()
        .sort_values("trade_date")
    )


def assert_summarizes(summary, features, extra_features):
    ((_, _, train, test),) = iter_folds(features.dropna())
    predictions = (
        test.close,
        predict_linear(train, test, features=[*FEATURES, *extra_features]),
    )
    assert (summary.start_date, summary.end_date) == (
        features.trade_date.min(),
        features.trade_date.max(),
    )
    assert (summary.raw_rows, summary.model_rows, summary.folds) == (
        len(features),
        len(features.dropna()),
        1,
    )
    assert summary[-6:] == approx(
        [
            metric
            for y_pred in predictions
            for metric in errors(test.target_next_close, y_pred)
        ]
    )
    assert summary.rmse_model >= summary.mae_model > 0


def read_report(output_dir, name):
    return pd.concat(map(pd.read_csv, (output_dir / name).glob("*.csv")))


def read_summaries(output_dir):
    texts = (
        path.read_text(encoding="utf-8")
        for path in (output_dir / "run_summary").glob("*.json")
    )
    return [json.loads(line) for text in texts for line in text.splitlines()]


def test_single_csv_run_uses_given_symbol(spark, tmp_path):
    (tmp_path / "bars.csv").write_text(
        make_csv_export(generate_random_walk("A", 60, seed=1), rate=range(60))
    )
    path_args = ["--input", f"{tmp_path}/bars.csv", "--output", f"{tmp_path}/run"]
    backtest_args = [
        "--folds",
        "0",
        "--first-train-rows",
        "10",
        "--test-rows",
        "4",
        "--trees",
        "3",
    ]
    main(["run", "--mode", "csv", "--symbols", "股票.X", *path_args, *backtest_args])
    (summary,) = read_summaries(tmp_path / "run")
    assert (summary["ts_code"], summary["folds"]) == ("股票.X", 7)
    assert set(read_report(tmp_path / "run", "feature_importance").feature) == {
        *FEATURES,
        "rate",
    }


def test_snapshot_in_custom_directory_is_valid_input(spark, odd_tables, tmp_path):
    stored_mode_args = [
        "--mode",
        "stored",
        "--input",
        f"{odd_tables}/daily_bars.parquet",
        "--trees",
        "2",
    ]
    output_args = ["--snapshots", f"{tmp_path}/saved", "--output", f"{tmp_path}/first"]
    main(["run", *stored_mode_args, *output_args, "--symbols", "LONG_X"])
    (snapshot,) = tmp_path.glob("saved/*/LONG_X_daily.csv")
    main(
        [
            "run",
            "--mode",
            "csv",
            "--input",
            str(snapshot),
            "--output",
            f"{tmp_path}/again",
        ]
    )
    assert [summary["ts_code"] for summary in read_summaries(tmp_path / "again")] == [
        "LONG_X"
    ]


@pytest.mark.parametrize(
    ("text", "hint"),
    [
        ("trade_date,open,high,low,close", "lacks the columns pre_close,vol,amount"),
        (
            f"{CSV_HEADER}\n20240102\n20240230",
            "has the bad date '20240230' in data line 2",
        ),
    ],
)
def test_strict_run_reports_invalid_file_and_writes_no_output(
    spark, tmp_path, capsys, text, hint
):
    (tmp_path / "bad.csv").write_text(text)
    path_args = ["--input", str(tmp_path), "--output", f"{tmp_path}/run"]
    with pytest.raises(SystemExit, match="1"):
        main(["run", "--mode", "csv", "--strict", *path_args])
    assert f"bad.csv {hint}" in capsys.readouterr().err
    assert not (tmp_path / "run").exists()


def test_backtest_command_writes_all_reports(spark, odd_tables, tmp_path):
    path_args = [
        "--input",
        f"{odd_tables}/daily_bars.parquet",
        "--output",
        str(tmp_path),
    ]
    main(["backtest", *path_args, "--trees", "3"])
    assert [len(read_report(tmp_path, name)) for name in REPORTS] == [3, 6, 86, 126]


@pytest.mark.parametrize(
    ("options", "hint"),
    [
        ("", "--mode"),
        ("--mode api", "needs --symbols"),
        ("--mode csv --start-date 20240101", "takes no dates"),
        ("--mode api --watchlist list --index-code IDX", "its own dates and indexes"),
        ("--mode stored --symbols A --index-code IDX", "needs --index-bars"),
    ],
)
def test_reports_missing_or_conflicting_options(capsys, options, hint):
    with pytest.raises(SystemExit):
        main(["run", "--input", "in", "--output", "out", *options.split()])
    assert hint in capsys.readouterr().err.splitlines()[-1]


def test_wrong_input_schema_exits_with_missing_columns_error(
    spark, odd_tables, tmp_path, capsys
):
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "backtest",
                "--input",
                f"{odd_tables}/watchlist.parquet",
                "--output",
                str(tmp_path),
            ]
        )
    assert capsys.readouterr().err.startswith(
        "barcast: The input lacks required columns"
    )
