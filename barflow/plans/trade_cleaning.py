"""Jobs that deduplicate and validate raw trades into a clean table and a quarantine."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barflow.functions.conditions import is_true
from barflow.functions.numbers import all_positive, floor_div
from barflow.functions.times import to_local_time
from barflow.operators.series import Series
from barflow.operators.trades import TRADE_KEY, TRADE_ORDER
from barflow.sources.datasets import read_table
from barflow.sources.jobs import run_concurrently
from barflow.sources.scratch import checkpointed, new_scratch_path
from barflow.sources.tables import Table

NEIGHBOURS = 10
MIN_NEIGHBOURHOOD = 5
OUTLIER_FACTOR = 2

_DDL = (
    "symbol string, trade_id bigint, traded_at timestamp_ltz, price double, quantity double, "
    "deliveries bigint, status string, median_price double, taker_buys boolean, "
    "side_inferred boolean, trade_date date"
)
# Split trades into blocks of this many seconds to limit skew from high-volume symbols.
_TRADE_SERIES = Series(keys=("symbol",), position="order", block_size=900)


def trade_table(spark: SparkSession, path: str) -> Table:
    """Return a table of classified trades at ``path``, partitioned by UTC date."""
    return Table(
        spark, path, StructType.fromDDL(_DDL), ["trade_date"], ["symbol", *TRADE_ORDER]
    )


def clean_trades(ticks: DataFrame, clean_table: Table, quarantine_table: Table) -> None:
    """Overwrite both tables with deduplicated ``ticks``, counting occurrences in ``deliveries``.

    A trade is ``invalid`` unless its price and quantity are finite and positive. It is an
    ``outlier`` if its price is more than twice or less than half the rolling ``median_price``. That
    window covers the trade and up to ten valid trades on either side, and must contain at least
    five trades to flag an outlier. All other trades are ``clean``.
    """
    first_values = [
        F.first(name).alias(name) for name in ticks.columns if name not in TRADE_KEY
    ]
    trades = checkpointed(
        ticks.groupBy(*TRADE_KEY).agg(*first_values, F.count("*").alias("deliveries"))
    )
    is_valid = is_true(all_positive("price", "quantity"))
    classified = checkpointed(
        _with_block_tick_directions(_with_status(trades.filter(is_valid)))
    )
    is_clean = F.col("is_clean")
    status = F.when(is_clean, "clean").otherwise("outlier")
    classified = classified.select("*", "order.*", status.alias("status"))
    invalid = trades.filter(~is_valid).withColumn("status", F.lit("invalid"))
    rejected = classified.filter(~is_clean).unionByName(
        invalid, allowMissingColumns=True
    )

    def write_output(output: tuple[Table, DataFrame]) -> None:
        table, df = output
        table.overwrite(checkpointed(df.to(table.schema)))

    outputs = [
        # Each task holds the clean trades of one time range, so the file count is already low.
        (
            replace(clean_table, gathers=False),
            _infer_taker_sides(_with_trade_date(classified.filter(is_clean))),
        ),
        (
            quarantine_table,
            _with_trade_date(rejected).withColumn("side_inferred", F.lit(False)),
        ),
    ]
    run_concurrently(ticks.sparkSession, write_output, outputs)


def trade_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the trades into a clean table and a quarantine, and return the rows of both."""
    scratch_dir = new_scratch_path(spark, "trades")
    clean_table, quarantine_table = (
        trade_table(spark, f"{scratch_dir}/{name}") for name in ("clean", "quarantine")
    )
    clean_trades(
        read_table(spark, data_dir, "trade_ticks"), clean_table, quarantine_table
    )
    return clean_table.read().unionByName(quarantine_table.read()).drop("trade_date")


def _with_trade_date(trades: DataFrame) -> DataFrame:
    return trades.withColumn(
        "trade_date", to_local_time("traded_at", "UTC").cast("date")
    )


def _with_status(trades: DataFrame) -> DataFrame:
    """Add ``median_price`` and ``is_clean``; move time and ID into ``order`` to keep rows narrow."""
    block_id = floor_div(F.unix_seconds("traded_at"), _TRADE_SERIES.block_size)
    ordered = trades.withColumns(
        {"order": F.struct(*TRADE_ORDER), _TRADE_SERIES.block: block_id}
    )
    window_prices = F.collect_list("price").over(
        _TRADE_SERIES.window.rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    )
    df = _TRADE_SERIES.around_rows(
        ordered.drop(*TRADE_ORDER),
        NEIGHBOURS,
        reads=["price"],
        prices=F.sort_array(window_prices),
    )

    count = F.size("prices")
    price = F.col("price")
    median = F.col("median_price")
    lower_median, upper_median = (
        F.get("prices", F.shiftright(n, 1)) for n in (count - 1, count)
    )
    is_out_of_bounds = (price > median * OUTLIER_FACTOR) | (
        price < median / OUTLIER_FACTOR
    )
    is_outlier = is_true((count >= MIN_NEIGHBOURHOOD) & is_out_of_bounds)
    df = df.withColumn("median_price", lower_median / 2 + upper_median / 2)
    return df.withColumn("is_clean", ~is_outlier).drop("prices")


def _with_block_tick_directions(trades: DataFrame) -> DataFrame:
    """Add tick directions for the clean trades within each block, without an extra shuffle.

    ``is_up`` is the direction of the latest price change, or null before the block's first change.
    ``ends_block`` is true if no clean trade follows in the block.
    """
    preceding_window, running_window, full_window = (
        _TRADE_SERIES.window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, 0, Window.unboundedFollowing)
    )
    price = F.when(F.col("is_clean"), F.col("price"))
    clean_count = F.count_if("is_clean")
    previous_price = F.last(price, ignorenulls=True).over(preceding_window)
    return trades.withColumn("is_up", _is_uptick(price, previous_price)).withColumns(
        {
            "is_up": F.last("is_up", ignorenulls=True).over(running_window),
            "ends_block": clean_count.over(running_window)
            == clean_count.over(full_window),
        }
    )


def _infer_taker_sides(trades: DataFrame) -> DataFrame:
    """Infer missing taker sides with the tick rule: a buy if the last price change was an uptick.

    Only trades that cannot be resolved within their block, plus each block's last, are shuffled.
    """
    tick_direction = F.col("is_up")
    is_unresolved = F.isnull("taker_buys") & tick_direction.isNull()
    boundary_trades = _TRADE_SERIES.with_previous(
        trades.filter(is_unresolved | F.col("ends_block")), "price"
    )
    is_up = F.coalesce(
        tick_direction, _is_uptick(F.col("price"), F.col("previous_price"))
    )
    price_move = F.when(is_up.isNotNull(), F.struct("order", is_up.alias("is_up")))
    inferred = (
        _TRADE_SERIES.with_running(
            boundary_trades.withColumn("move", price_move), F.max, {"last_move": "move"}
        )
        .filter(is_unresolved)
        .withColumn("is_up", F.col("last_move.is_up"))
        .select(trades.columns)
        .hint("rebalance", "trade_date")
    )
    trades = trades.filter(~is_unresolved).unionByName(inferred)
    return trades.withColumns(
        {
            "side_inferred": F.isnull("taker_buys") & tick_direction.isNotNull(),
            "taker_buys": F.coalesce("taker_buys", tick_direction),
        }
    )


def _is_uptick(price: Column, previous_price: Column) -> Column:
    return F.when(price != previous_price, price > previous_price)
