"""Tests for file sinks, keyed upserts and the stores built on them."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from barcast.queries import inputs
from barcast.sinks.files import write_csv, write_json, write_table
from barcast.sinks.upserts import UpsertTable
from barcast.storage import Storage
from tests.odd_rows import EDGE_CASE_SYMBOLS
from tests.support import (
    make_bars_from_closes,
    make_dataframe,
    generate_random_walk,
    collect_sorted_tuples,
)

KEY_VALUE_DDL = "key int, value string"


@pytest.mark.parametrize("write", [write_csv, write_json])
def test_round_trip_preserves_strings_dates_and_doubles(spark, tmp_path, write):
    symbols = [*EDGE_CASE_SYMBOLS, " ", "a\\", '""', "a\r\nb", "b\r", "null"]
    values = [(date(1, 1, 1), 0.1 + 0.2), (date(2011, 12, 30), 5e-324), (None, None)]
    rows = [(symbol, *value) for symbol in symbols for value in values]
    df = make_dataframe(spark, rows, "ts_code string, trade_date date, price double")
    write(df, f"{tmp_path}/report")
    assert collect_sorted_tuples(
        write(df, f"{tmp_path}/report")
    ) == collect_sorted_tuples(df)


def test_overwrites_partial_output_but_not_unrelated_files(spark, tmp_path):
    bars_df = make_bars_from_closes(spark, [1, 2])
    for name in ("stopped/_temporary/0", "stopped/part-00007.csv", "mine/prices.csv"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("left here")
    assert collect_sorted_tuples(
        write_csv(bars_df, f"{tmp_path}/stopped")
    ) == collect_sorted_tuples(bars_df)
    with pytest.raises(ValueError, match="would delete .*prices.csv"):
        write_csv(bars_df, f"{tmp_path}/mine")
    assert (tmp_path / "mine/prices.csv").exists()


def test_upsert_keeps_latest_values_and_history_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_DDL, ["key"], merge_every=2)
    for rows in ([(1, "a"), (2, "b")], [(2, None)], [(3, "c")], [(1, "d")], [(3, "e")]):
        table.upsert(make_dataframe(spark, rows, KEY_VALUE_DDL))
    assert collect_sorted_tuples(table.read()) == [(1, "d"), (2, None), (3, "e")]
    assert collect_sorted_tuples(table.read(as_of=2)) == [(1, "a"), (2, None), (3, "c")]
    load_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert load_dirs == {"loads-00000000-00000003", "loads-00000004-00000004"}


def test_glob_characters_in_paths_are_treated_literally(spark, tmp_path):
    base_dir = tmp_path / "run[1] {a,b}*?"
    table = UpsertTable(spark, f"{base_dir}/table", KEY_VALUE_DDL, ["key"])
    assert [
        table.upsert(make_dataframe(spark, [(key, "a")], KEY_VALUE_DDL))
        for key in (1, 2)
    ] == [0, 1]
    for write in (write_csv, write_json, write_table):
        assert collect_sorted_tuples(write(table.read(), f"{base_dir}/copy")) == [
            (1, "a"),
            (2, "a"),
        ]
    with pytest.raises(ValueError, match="would delete"):
        write_table(table.read(), str(base_dir))


def test_last_load_needs_few_storage_lookups_after_many_loads(
    spark, tmp_path, monkeypatch
):
    for range_size in (1, 16, 256):
        for first_load_id in range(0, 1440 - range_size + 1, range_size):
            load_dir = (
                tmp_path
                / f"loads-{first_load_id:08d}-{first_load_id + range_size - 1:08d}"
            )
            load_dir.mkdir()
            (load_dir / "_SUCCESS").touch()
    lookups, original_exists = [], Storage.exists
    monkeypatch.delattr(Storage, "glob")
    monkeypatch.setattr(
        Storage, "exists", lambda *args: lookups.append(args) or original_exists(*args)
    )
    assert UpsertTable(spark, str(tmp_path), KEY_VALUE_DDL, ["key"]).last_load() == 1439
    assert len(lookups) < 30


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    schema = "key int, n bigint"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], summed=["n"], merge_every=2
    )
    increment_df = make_dataframe(spark, [(1, 1)], schema)
    table.upsert(increment_df, 0)
    with pytest.raises(PySparkException):
        table.upsert(increment_df.withColumn("n", F.raise_error("stopped")), 1)
    assert collect_sorted_tuples(table.read()) == [(1, 1)]
    table.upsert(increment_df, 1)
    table.upsert(increment_df, 1)
    assert collect_sorted_tuples(table.read()) == [(1, 2)]
    with pytest.raises(ValueError, match="Load 0 comes after load 1"):
        table.upsert(increment_df, 0)


@pytest.mark.parametrize("n_wanted", [0, 3, 900])
def test_read_matching_returns_latest_rows_via_filter_or_join(
    spark, tmp_path, n_wanted
):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_DDL, ["key"])
    for value in ("old", "new"):
        table.upsert(
            make_dataframe(spark, [(key, value) for key in range(1000)], KEY_VALUE_DDL)
        )
    lookup_keys_df = make_dataframe(
        spark, [(key, None) for key in range(n_wanted)] * 2, KEY_VALUE_DDL
    )
    assert collect_sorted_tuples(table.read_matching(lookup_keys_df, "key")) == [
        (key, "new") for key in range(n_wanted)
    ]
