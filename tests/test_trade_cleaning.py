"""Tests for trade cleaning across block boundaries and its shuffle volume, on synthetic trades."""

import random

import pytest

from barflow.plans import trade_cleaning as cleaning
from barflow.schemas import TRADES
from barflow.sources.scratch import checkpointed
from barflow.sources.tables import Table
from barflow.statements import get_query_sql
from tests.support.comparing import (
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    run_sql,
)
from tests.support.rows import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    create_dataframe,
    make_trade,
    write_parquet,
)
from tests.support.shuffles import get_shuffles


@pytest.fixture
def clean(spark, tmp_path) -> Table:
    return cleaning.trade_table(spark, f"{tmp_path}/clean")


@pytest.fixture
def quarantine(spark, tmp_path) -> Table:
    return cleaning.trade_table(spark, f"{tmp_path}/quarantine")


def test_trades_are_shuffled_twice_even_with_null_side(
    spark, clean, quarantine, monkeypatch
):
    captured_dfs, original_writer = [], Table._writer

    def spy_writer(*args):
        writer = original_writer(*args)
        captured_dfs.append(writer._df)
        writer._df.collect()
        return writer

    monkeypatch.setattr(Table, "_writer", spy_writer)
    monkeypatch.setattr(
        cleaning, "checkpointed", lambda df: captured_dfs.append(df) or checkpointed(df)
    )
    rows = [
        make_trade(i, i * SECOND, 10.0 + i % 3, taker_buys=None) for i in range(3000)
    ]

    cleaning.clean_trades(create_dataframe(spark, rows, TRADES), clean, quarantine)

    shuffled_row_count = sum(
        shuffle.rows for df in captured_dfs for shuffle in get_shuffles(df)
    )
    assert 2 * len(rows) <= shuffled_row_count < 2.5 * len(rows)


def test_write_avoids_one_file_per_task_per_date(spark, clean, quarantine, set_conf):
    num_days, num_tasks = 12, 4
    set_conf("spark.sql.shuffle.partitions", num_tasks)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        make_trade(day, day * DAY, 1.0, symbol=f"S{i}")
        for day in range(num_days)
        for i in range(30)
    ]

    cleaning.clean_trades(create_dataframe(spark, rows, TRADES), clean, quarantine)

    assert num_days <= len(list_data_files(clean.path)) < num_days + num_tasks


def test_sides_are_forward_filled_across_flat_price_and_outlier_blocks(spark, tmp_path):
    rng, rows = random.Random(3), []
    for symbol, move_probability in {"FLAT": 0.0, "CALM": 0.05, "BRISK": 0.7}.items():
        offset, price = 0, 10.0
        for trade_id in rng.sample(range(1000), 400):
            offset += rng.choice([0, SECOND, MINUTE, 5 * MINUTE, HOUR])
            price = (
                float(rng.randint(9, 12)) if rng.random() < move_probability else price
            )
            observed_price = rng.choices([price, price * 10, None], [8, 1, 1])[0]
            side = rng.choice([None, None, True, False])
            rows.append(
                make_trade(
                    trade_id, offset, observed_price, symbol=symbol, taker_buys=side
                )
            )
    write_parquet(
        tmp_path / "trade_ticks.parquet", rows + rng.choices(rows, k=50), TRADES
    )

    cleaned = cleaning.trade_cleaning(spark, str(tmp_path)).toArrow()

    assert_same_rows(
        cleaned, run_sql(str(tmp_path), get_query_sql(cleaning.trade_cleaning))
    )


def test_groups_null_keys_and_deduplicates_by_trade_id(spark, clean, quarantine):
    rows = [
        make_trade(1, 0, 4.0, traded_at=None),
        make_trade(None, 0, 5.0),
        make_trade(None, 0, 5.0),
        make_trade(2, HOUR, 5.0),
        make_trade(2, DAY, 6.0),
        make_trade(3, 2 * DAY, 4.5),
        make_trade(4, 2 * DAY, None),
    ]
    rows = [row | {"symbol": None, "taker_buys": None} for row in rows]

    cleaning.clean_trades(
        create_dataframe(spark, rows, TRADES).coalesce(1), clean, quarantine
    )

    assert collect_sorted_rows(
        clean.read(), "trade_id", "price", "deliveries", "taker_buys"
    ) == [
        (1, 4.0, 1, None),
        (2, 5.0, 2, True),
        (3, 4.5, 1, False),
        (None, 5.0, 2, True),
    ]
    assert set(collect_sorted_rows(clean.read(), "median_price")) == {(4.75,)}
    assert collect_sorted_rows(quarantine.read(), "trade_id", "status") == [
        (4, "invalid")
    ]


def test_empty_input_clears_both_tables(spark, clean, quarantine):
    for rows in ([make_trade(1, 0, 1.0), make_trade(2, 0, None)], []):
        cleaning.clean_trades(create_dataframe(spark, rows, TRADES), clean, quarantine)

    assert (clean.read().count(), quarantine.read().count()) == (0, 0)
