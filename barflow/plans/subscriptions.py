"""Jobs that select symbols and build the subscription requests for their bar streams."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions.conditions import first_matching_rule
from barflow.functions.numbers import parse_number, truncating_div
from barflow.operators.ranking import top_n_per_group
from barflow.operators.series import Series
from barflow.sources.datasets import read_table
from barflow.sources.endpoints import Endpoint, format_for_sink
from barflow.sources.scratch import checkpointed, new_scratch_path

log = logging.getLogger(__name__)

_SNAPSHOT_SERIES = Series(keys=(), position="fetched_us", block_size=3_600_000_000)


@dataclass(frozen=True)
class SubscriptionConfig:
    """Settings for symbol selection and the exchange's subscription request format."""

    quote_asset: str = "USDT"
    symbols: int = 100
    streams_per_request: int = 50
    stream_suffix: str = "@kline_1m"


DEFAULT_SUBSCRIPTION_CONFIG = SubscriptionConfig()


def select_top_streams(
    snapshots: DataFrame, config: SubscriptionConfig = DEFAULT_SUBSCRIPTION_CONFIG
) -> DataFrame:
    """Return the stream names of each snapshot's highest-priced symbols, ranked in ``place``.

    A snapshot with an unparseable candidate price cannot be ranked and produces no rows.
    """
    candidates = snapshots.filter(F.col("symbol").contains(config.quote_asset))
    candidates = candidates.withColumn("price", parse_number(F.col("price")))
    # Unparseable prices sort first, so checking only the top rows is enough to detect them.
    sort_order = [F.desc_nulls_first("price"), "list_position"]
    top_symbols = top_n_per_group(
        candidates, ["fetched_at"], sort_order, config.symbols
    )
    all_prices_parsed = F.bool_and(F.isnotnull("price")).over(
        Window.partitionBy("fetched_at")
    )
    stream_name = F.concat(F.lower("symbol"), F.lit(config.stream_suffix))
    return (
        top_symbols.withColumn("readable", all_prices_parsed)
        .filter("readable")
        .select("fetched_at", "place", stream_name.alias("stream_name"))
    )


def subscription_requests(
    snapshots: DataFrame, config: SubscriptionConfig = DEFAULT_SUBSCRIPTION_CONFIG
) -> DataFrame:
    """Group each snapshot's selected streams into numbered batches, each with a JSON request."""
    batch_id = truncating_div(F.col("place") - 1, config.streams_per_request) + 1
    sorted_streams = F.sort_array(F.collect_list(F.struct("place", "stream_name")))
    request = F.struct(
        F.lit("SUBSCRIBE").alias("method"), "params", F.col("batch_id").alias("id")
    )
    return (
        select_top_streams(snapshots, config)
        .groupBy("fetched_at", batch_id.alias("batch_id"))
        .agg(sorted_streams["stream_name"].alias("params"))
        .withColumn("request", F.to_json(request))
    )


def skipped_snapshots(
    snapshots: DataFrame, config: SubscriptionConfig = DEFAULT_SUBSCRIPTION_CONFIG
) -> DataFrame:
    """Return the snapshots that produce no subscription, with their counts and a ``reason``."""
    is_candidate = F.col("symbol").contains(config.quote_asset)
    reason = first_matching_rule(
        {
            "no_candidates": F.col("candidates") == 0,
            "unreadable_price": F.col("bad_prices") > 0,
        }
    )
    return (
        snapshots.groupBy("fetched_at")
        .agg(
            F.count("*").alias("listed_symbols"),
            F.count_if(is_candidate).alias("candidates"),
            F.count_if(is_candidate & parse_number(F.col("price")).isNull()).alias(
                "bad_prices"
            ),
        )
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
    )


def publish_subscriptions(
    snapshots: DataFrame,
    sink: Endpoint,
    skipped_sink: Endpoint,
    config: SubscriptionConfig = DEFAULT_SUBSCRIPTION_CONFIG,
) -> DataFrame:
    """Write requests to ``sink`` and skipped snapshots to ``skipped_sink``; return the requests."""
    requests = checkpointed(subscription_requests(snapshots, config))
    records = requests.select(
        F.unix_millis("fetched_at").cast("string").alias("record_key"),
        F.col("request").cast("binary").alias("payload"),
    )
    sink.append(format_for_sink(records, sink))
    skipped_sink.append(skipped_snapshots(snapshots, config))
    log.info("Snapshots without a subscription are listed in %s", skipped_sink)
    return requests


def diff_subscriptions(
    snapshots: DataFrame, config: SubscriptionConfig = DEFAULT_SUBSCRIPTION_CONFIG
) -> DataFrame:
    """Return the streams added and removed between consecutive usable snapshots."""
    stream_sets = (
        select_top_streams(snapshots, config)
        .groupBy("fetched_at")
        .agg(F.collect_set("stream_name").alias("streams"))
        .withColumn("fetched_us", F.unix_micros("fetched_at"))
    )
    current_streams = F.col("streams")
    previous_streams = F.coalesce("previous_streams", F.array())
    changes = F.create_map(
        F.lit("subscribe"),
        F.array_except(current_streams, previous_streams),
        F.lit("unsubscribe"),
        F.array_except(previous_streams, current_streams),
    )
    return (
        _SNAPSHOT_SERIES.with_previous(stream_sets, "fetched_at", "streams")
        .select("*", F.explode(changes).alias("change_kind", "names"))
        .select(
            "fetched_at",
            F.explode("names").alias("stream_name"),
            "change_kind",
            "previous_fetched_at",
        )
    )


def subscription_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the subscription requests of every ticker snapshot as JSON lines; return them."""
    scratch_dir = new_scratch_path(spark, "subscriptions")
    return publish_subscriptions(
        read_table(spark, data_dir, "ticker_snapshots"),
        Endpoint(f"{scratch_dir}/requests", "text"),
        Endpoint(f"{scratch_dir}/skipped_snapshots", "json"),
    )


def subscription_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription changes between consecutive ticker snapshots."""
    return diff_subscriptions(read_table(spark, data_dir, "ticker_snapshots"))


def unusable_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker snapshots that cannot produce a subscription, with the reason."""
    return skipped_snapshots(read_table(spark, data_dir, "ticker_snapshots"))
