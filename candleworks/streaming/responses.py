"""Streaming jobs that process candle API responses from the landing directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleworks.functions.times import TimeLike
from candleworks.market import DAY, HOUR, MINUTE
from candleworks.operators.candles import current_candles, roll_up_valid
from candleworks.operators.coverage import range_accounts
from candleworks.operators.requests import RequestedSpans
from candleworks.operators.responses import get_fetch_attempts, page_candles
from candleworks.plans.backfill import OUTCOMES, screen_requests, store_requested
from candleworks.schemas import (
    CANDLE_COLUMNS,
    CANDLE_KEY,
    CANDLES_SCHEMA,
    SERIES_KEY,
    VALUES_DDL,
)
from candleworks.sources.store import CandleStore
from candleworks.sources.tables import SymbolReport, publish_table, new_run_path
from candleworks.streaming.ingest import CandleIngest
from candleworks.streaming.layouts import (
    by_month,
    build_sharded_table,
    by_symbol,
    by_symbol_month,
)
from candleworks.streaming.live_table import LiveTable
from candleworks.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_foreach_batch,
    read_landing_stream,
)


def start_ingest(
    landing_dir: str,
    store: CandleStore,
    checkpoint_dir: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that upserts the candles from each incoming response page into the store.

    The store is the only state: the latest version of a candle is kept regardless of arrival order.
    See :class:`CandleIngest` for dead-letter handling and per-batch metrics.
    """
    return CandleIngest(store, checkpoint_dir).start(landing_dir, trigger_config)


class BackfillIngest:
    """A streaming backfill that stores only the candles covered by ``requests_df``.

    The checkpoint, the ``failures`` table and each run's accepted and rejected requests are stored
    under ``folder``. Open-ended ranges are capped at ``as_of``, which defaults to now, so pass a
    future time to ingest live data. Responses processed before a request was added are not
    reprocessed; run a batch backfill to pick those up.
    """

    def __init__(
        self,
        requests_df: DataFrame,
        store: CandleStore,
        folder: str,
        as_of: TimeLike | None = None,
        require_usd: bool = True,
    ):
        self.store = store
        self.folder = folder
        report_dir = new_run_path(f"{folder}/requests")
        ranges_df, self.rejected_requests = screen_requests(
            requests_df, report_dir, as_of, require_usd
        )
        self._ranges = publish_table(ranges_df, f"{report_dir}/accepted_requests")
        self._spans = RequestedSpans(self._ranges)
        self.failures = SymbolReport(
            store.spark, f"{folder}/failed_responses", OUTCOMES
        )

    def start(
        self, landing_dir: str, trigger_config: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start streaming from ``landing_dir``, resuming from the checkpoint if there is one."""
        responses_df = read_landing_stream(
            self.store.spark, "api_responses", landing_dir, trigger_config
        )
        return start_foreach_batch(
            responses_df, self.apply, f"{self.folder}/checkpoint", trigger_config
        )

    def apply(self, responses_df: DataFrame) -> None:
        """Store a micro-batch's candles and record its failures. This is idempotent."""
        store_requested(responses_df, self._spans, self.store, self._record_failures)

    def _record_failures(self, outcomes_df: DataFrame) -> None:
        failed_df = outcomes_df.filter("outcome NOT IN ('ok', 'no_data')").distinct()
        existing_df = self.failures.read_around(failed_df)
        self.failures.append(failed_df.join(existing_df, "response_id", "left_anti"))

    def read(self) -> DataFrame:
        """Summarize stored candles and failed responses per valid request, as of the last batch."""
        stored_df = self.store.read_partitions(
            self._ranges.select("granularity", "symbol")
        )
        return range_accounts(
            self._ranges, current_candles(stored_df), self.failures.rows()
        )


class HourlyCandles(LiveTable):
    """Hourly candles aggregated from the latest version of each minute candle."""

    sources = ("api_responses",)
    fact_schema = CANDLES_SCHEMA
    result_schema = f"symbol string, time bigint, {VALUES_DDL}, n_minutes bigint"
    step = HOUR
    log_layout = result_layout = staticmethod(by_symbol_month)

    def facts(self, source_df: DataFrame) -> DataFrame:
        minute_candles_df = page_candles(source_df.filter(f"granularity = {MINUTE}"))
        return minute_candles_df.selectExpr(*CANDLE_COLUMNS, "time AS at")

    def summarize(self, facts_df: DataFrame) -> DataFrame:
        latest_df = current_candles(facts_df).selectExpr(
            "*", f"time - pmod(time, {HOUR}) AS hour"
        )
        return roll_up_valid(latest_df, ["symbol", "hour"]).withColumnRenamed(
            "hour", "time"
        )

    def read(self) -> DataFrame:
        return super().read().filter("n_minutes > 0")


class BackfillProgress(LiveTable):
    """The time range, next cursor and gap count of each series.

    Progress is aggregated from daily summaries, so a new page only requires recomputing the days
    it covers.
    """

    sources = ("api_responses",)
    fact_schema = "symbol string, granularity int, time bigint"
    result_schema = f"{fact_schema}, first_time bigint, last_time bigint, n_candles bigint, n_gaps bigint"
    keys = SERIES_KEY
    step = DAY
    log_layout = staticmethod(by_symbol_month)
    result_layout = staticmethod(by_symbol)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.progress = build_sharded_table(
            spark,
            f"{folder}/progress",
            "symbol string, granularity int, first_time bigint, last_time bigint, "
            "next_time bigint, n_candles bigint, n_gaps bigint",
        )

    def facts(self, source_df: DataFrame) -> DataFrame:
        return page_candles(source_df).selectExpr(*CANDLE_KEY, "time AS at")

    def summarize(self, facts_df: DataFrame) -> DataFrame:
        range_exprs = (
            "time AS first_time",
            "time AS last_time",
            "1 AS n_candles",
            "0 AS n_gaps",
        )
        ranges_df = facts_df.selectExpr(*SERIES_KEY, "period", *range_exprs)
        return self._chain(ranges_df, *SERIES_KEY, "period").withColumnRenamed(
            "period", "time"
        )

    def refresh(self, new_facts_df: DataFrame) -> None:
        super().refresh(new_facts_df)
        series_df = self._chain(self.results.read_around(new_facts_df), *SERIES_KEY)
        cursor = F.try_add("last_time", "granularity")
        self.progress.upsert(series_df.withColumn("next_time", cursor), SERIES_KEY)

    def read(self) -> DataFrame:
        return self.progress.read().drop("shard")

    @staticmethod
    def _chain(ranges_df: DataFrame, *keys: str) -> DataFrame:
        """Merge each key's non-overlapping candle ranges and count the gaps between them."""
        prev_last_time = F.lag("last_time").over(
            Window.partitionBy(*keys).orderBy("first_time")
        )
        return (
            ranges_df.withColumn(
                "distance", F.col("first_time").cast("decimal(20)") - prev_last_time
            )
            .groupBy(*keys)
            .agg(
                F.expr("min(first_time) AS first_time"),
                F.expr("max(last_time) AS last_time"),
                F.expr("sum(n_candles) AS n_candles"),
                F.expr("sum(n_gaps) + count_if(distance > granularity) AS n_gaps"),
            )
        )


class FailureRates(LiveTable):
    """The response failure rate per one-hour sliding window, with an ``alert`` flag for outages."""

    sources = ("api_responses",)
    fact_schema = "response_id bigint, answered boolean"
    result_schema = (
        "period_start bigint, n_responses bigint, n_failed bigint, failed_share double, "
        "alert boolean"
    )
    keys = ()
    step = 15 * MINUTE
    reach_ahead = HOUR - step
    period_column = "period_start"
    result_layout = staticmethod(by_month)

    alert_responses = 5
    alert_share = 0.5

    def facts(self, source_df: DataFrame) -> DataFrame:
        return get_fetch_attempts(
            source_df.withColumn("at", F.unix_seconds("received_at")), "at"
        )

    def summarize(self, facts_df: DataFrame) -> DataFrame:
        is_outage = f"n_responses >= {self.alert_responses} AND failed_share >= {self.alert_share}D"
        return (
            facts_df.groupBy(F.col("period").alias("period_start"))
            .agg(
                F.expr("count(*) AS n_responses"),
                F.expr("count_if(NOT answered) AS n_failed"),
            )
            .withColumn("failed_share", F.expr("n_failed / n_responses"))
            .withColumn("alert", F.expr(is_outage))
        )
