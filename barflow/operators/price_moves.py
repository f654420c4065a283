"""Alerts for trades that breach a band around an anchor price. Each alert resets the anchor.

Each alert depends on the previous one, but the data is skewed: one symbol may have a third of all
trades. Trades are therefore split into short sorted segments and processed in three steps:

1. Summarise each segment in parallel, without knowing its entry anchor. Its first alert can only
   be a trade that sets a new segment high or low, and that alert determines all later ones. The
   summary lists these candidates with the exit anchor and alert count each would produce.
2. Chain only the summaries, per symbol, to determine each segment's entry anchor.
3. Emit each segment's alerts in parallel.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.sources.scratch import checkpointed

_SEGMENT_KEY = ["symbol", "first_us", "first_id"]
_SEGMENT_KEY_DDL = "symbol string, first_us bigint, first_id bigint"
_TRADE_COLUMNS = ["traded_us", "trade_id", "price"]
_TRADES_DDL = "traded_us array<bigint>, trade_id array<bigint>, price array<double>"
_SUMMARY_DDL = (
    "last_us bigint, last_id bigint, candidates array<double>, exit_anchors array<double>, "
    "alert_counts array<bigint>"
)
_CHAINED_DDL = (
    "last_us bigint, last_id bigint, entry_anchor double, alerts_before bigint, "
    "anchor_price double, alert_count bigint"
)
_EMITTED_DDL = (
    "symbol string, trade_id bigint, traded_us bigint, price double, anchor_price double, "
    "alert_number bigint"
)
ANCHORS_DDL = "symbol string, last_us bigint, last_id bigint, anchor_price double, alert_count bigint"


@dataclass(frozen=True)
class PriceBand:
    """Alert thresholds: a price-to-anchor ratio <= ``lower`` or >= ``upper`` triggers an alert."""

    lower: float = 0.99
    upper: float = 1.01

    def first_outside(
        self, prices: np.ndarray, start: int, anchor: float
    ) -> int | None:
        """Scan from ``start`` in growing chunks and return the first breach's index, or None."""
        chunk_size = 64
        while start < len(prices):
            ratios = prices[start : start + chunk_size] / anchor
            is_outside = (ratios <= self.lower) | (ratios >= self.upper)
            if is_outside.any():
                return start + int(is_outside.argmax())
            start = start + chunk_size
            chunk_size = chunk_size * 4
        return None


def find_alerts(
    trades: DataFrame, anchors: DataFrame, band: PriceBand
) -> tuple[DataFrame, DataFrame]:
    """Return the alerts and updated anchors for deduplicated ``trades`` later than ``anchors``.

    ``anchors`` has the schema ``ANCHORS_DDL`` and holds each symbol's state: the last processed
    trade, the current anchor price and the cumulative alert count.
    """
    segments = checkpointed(_build_segment_summaries(trades, band))
    chained_df = checkpointed(
        _chain_segments(segments.drop(*_TRADE_COLUMNS), anchors, band)
    )
    states = chained_df.select(*anchors.columns).unionByName(anchors)
    latest_state = F.max(F.struct(*anchors.drop("symbol").columns)).alias("latest")
    new_anchors = (
        states.groupBy("symbol").agg(latest_state).select("symbol", "latest.*")
    )
    segments_with_alerts = chained_df.where(
        F.col("alert_count") > F.col("alerts_before")
    )
    return (
        _generate_alerts(segments.join(segments_with_alerts, _SEGMENT_KEY), band),
        new_anchors,
    )


def _build_segment_summaries(trades: DataFrame, band: PriceBand) -> DataFrame:
    sort_keys = ("symbol", "traded_us", "trade_id")
    schema = f"{_SEGMENT_KEY_DDL}, {_TRADES_DDL}, {_SUMMARY_DDL}"
    return (
        trades.select(
            "symbol", F.unix_micros("traded_at").alias("traded_us"), "trade_id", "price"
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInPandas(lambda batches: _split_into_segments(batches, band), schema)
    )


def _chain_segments(
    summaries: DataFrame, anchors: DataFrame, band: PriceBand
) -> DataFrame:
    return (
        summaries.join(
            anchors.select("symbol", "anchor_price", "alert_count"), "symbol", "left"
        )
        .withColumn("anchor_price", F.coalesce("anchor_price", F.col("candidates")[0]))
        .fillna({"alert_count": 0})
        .repartition("symbol")
        .sortWithinPartitions(*_SEGMENT_KEY)
        .mapInPandas(
            lambda batches: _propagate_anchors(batches, band),
            f"{_SEGMENT_KEY_DDL}, {_CHAINED_DDL}",
        )
    )


def _generate_alerts(segments: DataFrame, band: PriceBand) -> DataFrame:
    direction = F.when(F.col("price") > F.col("anchor_price"), "up").otherwise("down")
    return (
        segments.select("symbol", *_TRADE_COLUMNS, "entry_anchor", "alerts_before")
        .mapInPandas(lambda batches: _emit_alerts(batches, band), _EMITTED_DDL)
        .select(
            "symbol",
            "trade_id",
            F.timestamp_micros("traded_us").alias("traded_at"),
            "price",
            "anchor_price",
            direction.alias("direction"),
            "alert_number",
        )
    )


def _split_into_segments(
    batches: Iterator[pd.DataFrame], band: PriceBand
) -> Iterator[pd.DataFrame]:
    """Build one segment per symbol and Arrow batch, so the batch size bounds segment length."""
    for batch in batches:
        rows = []
        for symbol, trades in batch.groupby("symbol", sort=False):
            times, ids, prices = (trades[name].to_numpy() for name in _TRADE_COLUMNS)
            summary = (times[-1], ids[-1], *_summarise_segment(prices, band))
            rows.append((symbol, times[0], ids[0], times, ids, prices, *summary))
        yield pd.DataFrame(rows)


def _summarise_segment(
    prices: np.ndarray, band: PriceBand
) -> tuple[np.ndarray, list[float], list[int]]:
    highs = np.maximum.accumulate(prices)
    lows = np.minimum.accumulate(prices)
    candidates = np.flatnonzero(
        np.r_[True, (highs[1:] > highs[:-1]) | (lows[1:] < lows[:-1])]
    )
    # Paths from different candidates converge quickly, so memoise to visit each alert only once.
    outcome_cache: dict[int, tuple[float, int]] = {}
    for index in candidates:
        path = []
        while index is not None and index not in outcome_cache:
            path.append(index)
            index = band.first_outside(prices, index + 1, prices[index])
        anchor, count = (prices[path[-1]], 0) if index is None else outcome_cache[index]
        for count, alert_index in enumerate(reversed(path), count + 1):
            outcome_cache[alert_index] = anchor, count
    exit_anchors, alert_counts = zip(*[outcome_cache[index] for index in candidates])
    return prices[candidates], list(exit_anchors), list(alert_counts)


def _propagate_anchors(
    batches: Iterator[pd.DataFrame], band: PriceBand
) -> Iterator[pd.DataFrame]:
    symbol, state = None, None
    for batch in batches:
        rows = []
        for segment in batch.itertuples():
            if segment.symbol != symbol:
                symbol = segment.symbol
                state = (segment.anchor_price, segment.alert_count)
            anchor, count = state
            candidate_index = band.first_outside(segment.candidates, 0, anchor)
            if candidate_index is not None:
                state = (
                    segment.exit_anchors[candidate_index],
                    count + segment.alert_counts[candidate_index],
                )
            bounds = (
                segment.first_us,
                segment.first_id,
                segment.last_us,
                segment.last_id,
            )
            rows.append((symbol, *bounds, anchor, count, *state))
        yield pd.DataFrame(rows)


def _emit_alerts(
    batches: Iterator[pd.DataFrame], band: PriceBand
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for segment in batch.itertuples():
            alert_indices, anchors = [], [segment.entry_anchor]
            start = 0
            while (
                index := band.first_outside(segment.price, start, anchors[-1])
            ) is not None:
                alert_indices.append(index)
                anchors.append(segment.price[index])
                start = index + 1
            yield pd.DataFrame(
                {
                    "symbol": segment.symbol,
                    **{
                        name: getattr(segment, name)[alert_indices]
                        for name in _TRADE_COLUMNS
                    },
                    "anchor_price": anchors[:-1],
                    "alert_number": segment.alerts_before
                    + np.arange(1, len(alert_indices) + 1),
                }
            )
