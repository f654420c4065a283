"""Job entry points, wired to the sources and tables configured in the deployment's settings."""

import logging
from dataclasses import dataclass, field
from datetime import UTC, datetime
from threading import Event
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barflow import catalog
from barflow.functions.times import get_previous_hours
from barflow.models.examples import build_bar_pairs
from barflow.models.next_close import SlopeModels
from barflow.operators.bars import minute_bars
from barflow.plans import gold_loads, gold_upkeep
from barflow.plans.bronze import republish_closed_bars, validate_and_split_records
from barflow.plans.compaction import compact
from barflow.plans.gold_repair import repair
from barflow.plans.quarantine import replay_quarantine
from barflow.plans.retention import archive_superseded_updates
from barflow.plans.silver import merge_replay, rebuild
from barflow.plans.subscriptions import publish_subscriptions
from barflow.plans.trade_cleaning import clean_trades, trade_table
from barflow.schemas import DATA_TRACKS, TICKER_SNAPSHOTS, TRADES
from barflow.settings import Settings, SettingsError
from barflow.sources.endpoints import (
    Endpoint,
    is_ready,
    with_batch_limit,
    read_topic,
    stream_frames,
)
from barflow.sources.tables import Table, quarantine_table, silver_table
from barflow.sources.warehouse import (
    REJECTS_TABLE_NAME,
    Warehouse,
    connector_warehouse,
    lake_warehouse,
)
from barflow.streaming import boards, silver, trade_check, trades
from barflow.streaming.alerts import start_price_alerts
from barflow.streaming.archive import archive_table, start_archive
from barflow.streaming.bronze import start_bronze
from barflow.streaming.gold import Chain, run_medallion_pipeline, start_gold
from barflow.streaming.runs import StreamRun, await_streams
from barflow.streaming.scoring import forecast_table, start_forecasts

log = logging.getLogger(__name__)

SILVER_RULES = ("first", "first_on_time", "closed")
LIVE_VIEWS = (
    "latest_quotes",
    "hourly_bars",
    "feed_sessions",
    "minute_bars",
    "sliding_turnover",
    "price_alerts",
    "trades_outside_bars",
)

_POLL_SECONDS = 2.0


class Stopped(Exception):
    """Raised when a job is asked to stop while still waiting for its source."""


@dataclass(frozen=True)
class Deployment:
    """One method per job. Streams run until ``stop`` is set or, if ``once``, until caught up."""

    spark: SparkSession
    settings: Settings
    stop: Event = field(default_factory=Event)

    def subscribe(self) -> None:
        """Publish bar subscription requests for the top symbols in the ticker snapshots."""
        publish_subscriptions(
            self._at("ticker_snapshots").read(self.spark, TICKER_SNAPSHOTS),
            self._at("subscription_requests"),
            self._at("skipped_snapshots"),
        )

    def bronze(self, once: bool = False) -> None:
        """Stream socket frames containing bar messages to the kline topic."""
        frames = stream_frames(self.spark, self._paced("feed_frames"))
        sinks = self._at("kline_topic"), self._at("unreadable_frames")
        self._await(start_bronze(frames, *sinks, self._run("bronze", once)))

    def silver(self, once: bool = False, keep: str = "first") -> None:
        """Stream the topic into silver, deduplicating by symbol and second."""
        records = self._topic_stream(paced=keep == "first")
        common_args = (
            self._run(f"silver_{keep}", once),
            self.settings.zone,
            self.settings.extra_fields,
        )
        if keep == "first_on_time":
            self._await(
                silver.start_silver_dropping_late(records, self._silver, *common_args)
            )
        else:
            start_stream = (
                silver.start_silver
                if keep == "first"
                else silver.start_silver_closed_wins
            )
            self._await(
                start_stream(
                    records, self._silver, self._at("non_messages"), *common_args
                )
            )

    def gold_hour(self, run_time: datetime | None = None, hours: int = 1) -> None:
        """Load the ``hours`` hours before ``run_time`` into the warehouse, with one retry."""
        partitions = get_previous_hours(
            run_time or datetime.now(UTC), self.settings.zone, hours
        )

        def load_partitions() -> list[gold_loads.TableLoadResult]:
            silver_df = self._whole_silver.read_partitions(partitions)
            return gold_loads.load_hours(silver_df, self._warehouse, partitions)

        gold_loads.run_with_retry(load_partitions, self.settings.retry_delay_seconds)

    def backfill(
        self, first: datetime | None = None, last: datetime | None = None
    ) -> None:
        """Reload a range of hourly silver partitions (all by default) into the warehouse."""
        report = gold_loads.backfill(
            self._whole_silver.read(), self._warehouse, first, last
        )
        report.filter("reloaded").groupBy("table_name").sum().show(truncate=False)

    def repair(self) -> None:
        """Reload only the hours in which the warehouse differs from silver."""
        warehouse = self._editable_warehouse
        repair(self._whole_silver.read(), warehouse).groupBy("table_name").sum().show()

    def gold_stream(self, once: bool = False) -> None:
        """Stream silver into the warehouse, as an alternative to hourly batch loads."""
        warehouse = self._editable_warehouse
        self._await(
            start_gold(self._silver.read_stream(), warehouse, self._run("gold", once))
        )

    def chain(self, once: bool = False) -> None:
        """Run bronze, silver and gold together, propagating revisions however late they arrive."""
        if self.settings.table_format == "delta":
            raise SettingsError(
                "A stream from a Delta table skips the revisions that chain needs"
            )
        sinks = self._at("kline_topic"), self._at("unreadable_frames")
        stores = Chain(
            *sinks, self._silver, self._editable_warehouse, self.settings.extra_fields
        )
        frames = stream_frames(self.spark, self._paced("feed_frames"))
        run_medallion_pipeline(frames, stores, self._run("chain", once), self.stop)

    def live(self, view: str, once: bool = False) -> None:
        """Run the stream for a live view, writing to the lake directory of the same name."""
        run, sink = self._run(view, once), self._at(view)
        match view:
            case "latest_quotes":
                quotes_table = boards.latest_quotes_table(self.spark, sink.path)
                stream = boards.start_latest_quotes(
                    self._topic_stream(paced=True), quotes_table, run
                )
            case "hourly_bars":
                hourly_table = boards.hourly_bar_table(self.spark, sink.path)
                stream = boards.start_hourly_bars(
                    self._silver.read_stream(), hourly_table, run
                )
            case "feed_sessions":
                stream = run.append_to(boards.feed_sessions(self._topic_stream()), sink)
            case "minute_bars":
                stream = run.append_to(
                    trades.build_final_minute_bars(self._trade_stream()), sink
                )
            case "sliding_turnover":
                stream = run.append_to(
                    trades.sliding_turnover(self._trade_stream()), sink
                )
            case "price_alerts":
                stream = start_price_alerts(self._trade_stream(), sink.path, run)
            case "trades_outside_bars":
                findings_table = trade_check.findings_table(self.spark, sink.path)
                input_streams = self._trade_stream(paced=True), self._topic_stream(
                    paced=True
                )
                stream = trade_check.start_trade_check(
                    *input_streams, findings_table, run
                )
            case _:
                raise ValueError(f"{view} is none of {LIVE_VIEWS}")
        self._await(stream)

    def fit_forecasts(self, output: str) -> None:
        """Fit the next-close models on warehouse data and save them to a new directory."""
        SlopeModels.fit(
            build_bar_pairs(minute_bars(self._warehouse.read(DATA_TRACKS))), output
        )

    def forecast(self, models: str, once: bool = False) -> None:
        """Score closed bars arriving in silver with the saved next-close models."""
        slope_models = SlopeModels.load(self.spark, models)
        table = forecast_table(self.spark, self._at("forecasts").path)
        run = self._run("forecasts", once)
        self._await(
            start_forecasts(self._silver.read_stream(), slope_models, table, run)
        )

    def screen(self, output: str) -> None:
        """Split the topic into valid and quarantined records and write them to a new directory."""
        validate_and_split_records(self._topic(), output).groupBy(
            "reason"
        ).count().show(truncate=False)

    def rebuild_silver(self) -> None:
        """Rebuild silver from the full topic, keeping the highest-ranked update for each second."""
        sinks = self._silver, self._quarantine
        rebuild(self._topic(), *sinks, self.settings.zone, self.settings.extra_fields)

    def replay(self) -> None:
        """Merge the topic into silver: add missing updates and restore displaced closed bars."""
        merge_replay(
            self._topic(), self._silver, self.settings.zone, self.settings.extra_fields
        )

    def mend(self) -> None:
        """Mend the records that rebuild-silver quarantined, and bring them into silver."""
        parse_options = self.settings.zone, self.settings.extra_fields
        replay_quarantine(self._quarantine, self._silver, *parse_options).groupBy(
            "outcome"
        ).count().show()

    def retain(self, run_time: datetime | None = None) -> None:
        """Move superseded open-bar updates past the retention period to silver_archive."""
        settings = self.settings
        run_time = run_time or datetime.now(UTC)
        run_time = run_time.replace(tzinfo=run_time.tzinfo or ZoneInfo(settings.zone))
        archive = silver_table(
            self.spark, self._at("silver_archive").path, settings.table_format
        )
        archive_superseded_updates(
            self._silver, archive, run_time, settings.retention_hours
        )

    def archive(self, once: bool = False) -> None:
        """Stream raw records into topic_archive to keep them beyond the topic's retention."""
        settings = self.settings
        run = self._run("archive", once)
        # Only rate-limit Kafka, which preserves offset order. Files can arrive in any order.
        records = self._topic_stream(paced=self._at("kline_topic").is_kafka)
        table = archive_table(
            self.spark, self._at("topic_archive").path, settings.table_format
        )
        self._await(
            start_archive(
                records, table, run, settings.records_per_batch, settings.zone
            )
        )

    def clean_trades(self) -> None:
        """Split the trade capture into the tables clean_trades and quarantined_trades."""
        paths = [self._at(name).path for name in ("clean_trades", "quarantined_trades")]
        ticks = self._at("trade_ticks").read(self.spark, TRADES)
        clean_trades(ticks, *[trade_table(self.spark, path) for path in paths])

    def compact(self) -> None:
        """Compact the small files in silver's fragmented hourly partitions."""
        compact(self._silver)

    def republish(self) -> None:
        """Publish silver's closed bars as feed messages to the republished_bars sink."""
        republish_closed_bars(self._whole_silver.read(), self._at("republished_bars"))

    def merge_gold(self) -> None:
        """Upsert all of silver into the warehouse to propagate corrections."""
        warehouse = self._editable_warehouse
        gold_upkeep.merge_silver(self._whole_silver.read(), warehouse)

    def recluster(self, output: str) -> None:
        """Copy the warehouse to a new directory, deduplicated and clustered by symbol."""
        report = gold_upkeep.recluster(self.spark, self._warehouse.read, output)
        report.groupBy("table_name").sum().show(truncate=False)

    def query(self, name: str, output: str | None = None) -> None:
        """Run a query on the lake and preview the result, or save it in full to a new directory."""
        if self.settings.table_format != "parquet":
            raise SettingsError(
                "Queries read Parquet tables; point --lake at an export"
            )
        result_df = catalog.queries()[name](self.spark, self.settings.lake)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show(truncate=False)

    @property
    def _silver(self) -> Table:
        return silver_table(
            self.spark, self._at("silver_klines").path, self.settings.table_format
        )

    @property
    def _whole_silver(self) -> Table:
        """Silver, checked for completeness: loads treat a missing hour as empty and clear it."""
        table = self._silver
        if table.is_new():
            raise SettingsError(f"There is no silver table at {table.path}")
        if table.unfinished_rewrites():
            raise RuntimeError(
                "Silver is being rewritten. If that has stopped, run compact."
            )
        return table.as_declared()

    @property
    def _quarantine(self) -> Table:
        return quarantine_table(self.spark, self._at("non_messages_at_rebuild").path)

    @property
    def _warehouse(self) -> Warehouse:
        settings = self.settings
        if database := settings.endpoints.get("warehouse"):
            return connector_warehouse(
                self.spark, database, self._at(REJECTS_TABLE_NAME).path, settings.zone
            )
        return lake_warehouse(
            self.spark, settings.lake, settings.zone, settings.table_format
        )

    @property
    def _editable_warehouse(self) -> Warehouse:
        if "warehouse" in self.settings.endpoints:
            raise SettingsError(
                "A warehouse behind a connector only takes gold-hour and backfill"
            )
        return self._warehouse

    def _at(self, name: str) -> Endpoint:
        return self.settings.endpoint(name)

    def _awaited(self, name: str) -> Endpoint:
        """Wait for a source to exist and return it without a batch size limit."""
        source = self._at(name)
        while not is_ready(self.spark, source):
            log.info("Waiting for %s", name)
            if self.stop.wait(_POLL_SECONDS):
                raise Stopped(name)
        return source

    def _paced(self, name: str) -> Endpoint:
        """Return a source rate-limited to ``records_per_batch``, for order-independent jobs.

        Files and topic partitions overlap in event time. In a job with a watermark or an anchor,
        records deferred by the limit would be treated as late.
        """
        return with_batch_limit(
            self.spark, self._awaited(name), self.settings.records_per_batch
        )

    def _topic(self) -> DataFrame:
        return read_topic(self.spark, self._at("kline_topic"))

    def _topic_stream(self, paced: bool = False) -> DataFrame:
        source = self._paced("kline_topic") if paced else self._awaited("kline_topic")
        return read_topic(self.spark, source, streaming=True)

    def _trade_stream(self, paced: bool = False) -> DataFrame:
        source = self._paced("trade_ticks") if paced else self._awaited("trade_ticks")
        return source.read_stream(self.spark, TRADES)

    def _run(self, name: str, once: bool) -> StreamRun:
        checkpoint = self._at("checkpoints").table(name).path
        return StreamRun(checkpoint, None if once else self.settings.interval)

    def _await(self, *streams: StreamingQuery) -> None:
        await_streams(*streams, until=self.stop)
