"""Command-line interface for running routine candle store jobs and named queries."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.market import GRANULARITIES, MINUTE
from candleworks.plans.archives import export_archive, import_archive, query_archive
from candleworks.plans.backfill import download, same_request, strict_ranges
from candleworks.plans.collector import queue_gaps, queue_outstanding
from candleworks.plans.maintenance import compact
from candleworks.queries import discover_queries
from candleworks.session import build_session
from candleworks.sources.files import HadoopPath
from candleworks.sources.store import CandleStore
from candleworks.sources.symbol_lists import read_distinct_symbols
from candleworks.sources.tables import read_landing_table
from candleworks.streaming.ingest import LedgeredCandleIngest
from candleworks.streaming.prices import PriceFeed
from candleworks.streaming.responses import BackfillIngest, start_ingest
from candleworks.streaming.runner import TriggerConfig, start_parquet_sink
from candleworks.streaming.ticker import LatestPriceTable

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# Upper bound on stored candles for streams started without an end date.
_DEFAULT_END_DATE = "2100-01-01"

_ARGUMENTS = {
    "symbols": {"help": "a list file, or one symbol containing -USD"},
    "symbol": {"help": "the exact symbol"},
    "list_file": {"help": "text file with one symbol per line"},
    "first": {"help": "ISO date or date-time, inclusive"},
    "last": {
        "help": "ISO date or date-time, inclusive; a bare date means midnight UTC"
    },
    "archive": {"help": "folder of SYMBOL/YYYY/MM.parquet folders"},
    "landing": {"help": "folder in which the collector lands Parquet files"},
    "folder": {"help": "folder for the stream's own tables and its checkpoint"},
    "name": {"help": "a query of candleworks.queries"},
    "data_dir": {"help": "folder with one NAME.parquet per landed table"},
    "--store": {
        "default": "data",
        "help": "folder of the candle store (default: data)",
    },
    "--responses": {"required": True, "help": "landed responses, as Parquet"},
    "--queue": {
        "required": True,
        "help": "folder from which the collector takes its work",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its position",
    },
    "--start": {"help": "ISO date or date-time (default: 2012-01-01)"},
    "--end": {"help": "ISO date or date-time (default: now, or for a stream, none)"},
    "--granularity": {"type": int, "choices": GRANULARITIES, "default": MINUTE},
    "--interval": {"help": "keep running with a batch this often, such as '1 minute'"},
    "--output": {
        "help": "write the whole result to this new folder instead of showing its start"
    },
    "--local-cores": {"type": int, "help": "run on this machine instead of a cluster"},
}


def _load_symbols(spark: SparkSession, list_file_or_symbol: str) -> DataFrame:
    if HadoopPath(spark, list_file_or_symbol).exists():
        return read_distinct_symbols(spark, list_file_or_symbol)
    if "-USD" not in list_file_or_symbol:
        raise ValueError(
            f"{list_file_or_symbol} is neither a list file nor a symbol with -USD."
        )
    return spark.range(1).select(F.lit(list_file_or_symbol).alias("symbol"))


def _plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Queue collector requests for the backfill windows that have no response yet."""
    requests = same_request(
        _load_symbols(spark, args.symbols), args.start, args.end, args.granularity
    )
    responses = read_landing_table(spark, "api_responses", args.responses)
    return queue_outstanding(strict_ranges(requests), responses, args.queue)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill the store from landed responses for one symbol or a list of symbols."""
    symbols = _load_symbols(spark, args.symbols)
    responses = read_landing_table(spark, "api_responses", args.responses)
    return download(
        symbols, responses, args.store, args.start, args.end, args.granularity
    )


def _refetch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Queue collector requests for the fewest windows that cover the gaps in the store."""
    return queue_gaps(CandleStore(spark, args.store).read(), args.queue)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read one symbol's stored candles in a time range, oldest first."""
    store = CandleStore(spark, args.store)
    return store.query(args.symbol, args.first, args.last, args.granularity)


def _query_archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read one symbol's candles in a time range directly from a monthly-partitioned archive."""
    return query_archive(spark, args.archive, args.symbol, args.first, args.last)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the store, removing duplicate candles."""
    return compact(CandleStore(spark, args.store))


def _replay_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge quarantined updates into the store."""
    CandleStore(spark, args.store).readmit()


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a monthly-partitioned archive into the store and show the rejected rows."""
    return import_archive(
        args.archive, CandleStore(spark, args.store), args.granularity
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the listed symbols' candles to a monthly-partitioned archive and show the manifest."""
    symbols = read_distinct_symbols(spark, args.list_file)
    candles = CandleStore(spark, args.store).scan(symbols, args.granularity)
    return export_archive(candles, symbols, args.archive, args.granularity)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream landed responses into the store, logging each batch and saving dead-letter records."""
    store = CandleStore(spark, args.store)
    start_ingest(
        args.landing, store, args.checkpoint, TriggerConfig(args.interval)
    ).awaitTermination()


def _ingest_with_ledger(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest responses, record each one's inserts and updates, and show per-batch totals."""
    ingest = LedgeredCandleIngest(CandleStore(spark, args.store), args.folder)
    ingest.start(args.landing, TriggerConfig(args.interval)).awaitTermination()
    return ingest.batches().orderBy(F.desc("batch_id"))


def _ingest_filtered(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream only the given symbols and dates into the store, and record failed responses."""
    requests = same_request(
        _load_symbols(spark, args.symbols), args.start, args.end, args.granularity
    )
    strict_ranges(requests, _DEFAULT_END_DATE)
    store = CandleStore(spark, args.store)
    ingest = BackfillIngest(
        requests, store, args.checkpoint, _DEFAULT_END_DATE, require_usd=False
    )
    ingest.start(args.landing, TriggerConfig(args.interval)).awaitTermination()
    return requests.select("request_id", "symbol").join(ingest.read(), "request_id")


def _board(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream landed ticker messages into a table of the listed symbols' latest prices."""
    price_table = LatestPriceTable(spark, args.folder)
    price_table.start(
        args.list_file, args.landing, TriggerConfig(args.interval)
    ).awaitTermination()
    return price_table.read()


def _publish_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every price change for the listed symbols as Parquet under FOLDER/changes."""
    changes = PriceFeed(spark, args.folder, args.list_file, args.landing).changes()
    sink_paths = f"{args.folder}/changes", f"{args.folder}/changes_checkpoint"
    start_parquet_sink(
        changes, *sink_paths, TriggerConfig(args.interval)
    ).awaitTermination()


def _run_named_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a directory of landing tables."""
    queries = discover_queries()
    if args.name not in queries:
        raise ValueError(
            f"Unknown query {args.name}. Choose from: {', '.join(sorted(queries))}."
        )
    return queries[args.name](spark, args.data_dir)


_COMMANDS: dict[str, tuple[Command, str]] = {
    "plan": (_plan, "symbols --responses --queue --start --end --granularity --output"),
    "backfill": (
        _backfill,
        "symbols --responses --store --start --end --granularity --output",
    ),
    "refetch": (_refetch, "--store --queue --output"),
    "query": (_query, "symbol first last --store --granularity --output"),
    "query-archive": (_query_archive, "archive symbol first last --output"),
    "compact": (_compact, "--store --output"),
    "readmit": (_replay_quarantine, "--store"),
    "import": (_import, "archive --store --granularity --output"),
    "export": (_export, "list_file archive --store --granularity --output"),
    "ingest": (_ingest, "landing --store --checkpoint --interval"),
    "ledger": (_ingest_with_ledger, "landing folder --store --interval --output"),
    "follow": (
        _ingest_filtered,
        "symbols landing --store --checkpoint --start --end --granularity --interval --output",
    ),
    "board": (_board, "list_file landing folder --interval --output"),
    "changes": (_publish_changes, "list_file landing folder --interval"),
    "run": (_run_named_query, "name data_dir --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candleworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in [*arguments.split(), "--local-cores"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.local_cores)
    try:
        result = args.command(spark, args)
    except ValueError as error:
        parser.error(str(error))
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
