"""Run the jobs, streams and named queries from the command line. Times are ISO 8601, in UTC unless zoned."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from trackrecord.markets import CRYPTO, MARKETS
from trackrecord.plans import ingest, retention, upkeep
from trackrecord.plans.analysis import MissingBarsError
from trackrecord.plans.backfill import backfill, backfill_store
from trackrecord.plans.changes import ChangeLog
from trackrecord.plans.jobs import Job, Locations, wall_clock
from trackrecord.plans.restatement import Restatement
from trackrecord.queries.catalog import QUERIES
from trackrecord.reports.dashboard import PANELS, Dashboard
from trackrecord.reports.statements import STATEMENTS, build_panel_statement
from trackrecord.session import build_session
from trackrecord.sources.inputs import (
    SOURCE_KINDS,
    MissingColumnsError,
    Source,
    scan_submissions,
)
from trackrecord.sources.store import Store
from trackrecord.sources.tables import STORE_FACTORIES, Tables
from trackrecord.streaming.activity import ActivitySessions, SubmissionRates
from trackrecord.streaming.alerts import DrawdownAlerts
from trackrecord.streaming.bars import ForwardReturns, HourlyBars, PricedPositions
from trackrecord.streaming.refresh import ContinuousRefresh
from trackrecord.streaming.targets import LatestBook, TradeLog

STREAMS = {
    "latest-book": LatestBook,
    "trades": TradeLog,
    "forward-returns": ForwardReturns,
    "hourly-bars": HourlyBars,
    "submission-rates": SubmissionRates,
    "activity-sessions": ActivitySessions,
    "priced-positions": PricedPositions,
    "drawdown-alerts": DrawdownAlerts,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Carry out one command, on ``spark`` or a session of its own."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trackrecord").setLevel(options.log_level)
    try:
        options.command(
            spark or build_session(options.master, dict(options.conf)), options
        )
    except (MissingBarsError, MissingColumnsError) as error:
        raise SystemExit(str(error)) from error


def _run(spark: SparkSession, options: Namespace) -> None:
    """Analyse a market and update its position and return stores."""
    job = _build_job(spark, options)
    if options.repeat:
        job.repeat(wall_clock(job.market.step))
    else:
        job.run(_resolve_clock(options))


def _restate(spark: SparkSession, options: Namespace) -> None:
    """Apply one load of submissions to a market's stores, and show the models and dates that it recomputed."""
    job = _build_job(spark, options)
    clock = _resolve_clock(options)
    load = scan_submissions(
        spark, job.locations.submissions, job.market.window(clock).read_from, clock
    )
    recomputed = Restatement(
        job, options.folder, _build_change_log(job, options)
    ).apply(load, clock, options.bars_revision)
    _write_or_show(recomputed.orderBy("model_id", "trade_date"), options)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Keep a market's stores current from streams of submissions and bars, in folders or catalog tables."""
    job = _build_job(spark, options)
    stream = ContinuousRefresh(
        job,
        options.folder,
        lambda: _resolve_clock(options),
        _build_change_log(job, options),
    )
    stream.start(
        job.locations.submissions, job.locations.bars, every=options.every
    ).awaitTermination()


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Maintain one of the live tables from streams of files."""
    stream = STREAMS[options.name](spark, options.folder)
    if len(options.inputs) != len(stream.inputs):
        raise SystemExit(f"{options.name} takes {len(stream.inputs)} input location(s)")
    stream.start(
        *[_build_source(path, options) for path in options.inputs], every=options.every
    ).awaitTermination()


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild crypto returns for a range of dates, resuming after a stop."""
    submissions = scan_submissions(spark, _build_input_source("submissions", options))
    bars = _build_input_source("bars", options).read(spark, CRYPTO.bar_schema)
    store = backfill_store(spark, options.returns)
    backfill(
        submissions,
        bars,
        store,
        _resolve_clock(options),
        options.first_date,
        options.last_date,
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Merge a load of raw submissions or bars into the clean tables in a folder."""
    market = MARKETS[options.market]
    source = _build_source(options.load, options)
    folder = options.folder
    if options.table == "bars":
        ingest.merge_bars(
            ingest.bar_store(spark, f"{folder}/bars", market),
            source.read(spark, market.bar_schema),
        )
    else:
        snapshots = ingest.snapshot_store(spark, f"{folder}/snapshots", market)
        quarantine = ingest.quarantine_store(spark, f"{folder}/quarantine")
        report = ingest.ingest_submissions(
            scan_submissions(spark, source), snapshots, quarantine
        )
        report.groupBy("status").count().show()


def _adopt(spark: SparkSession, options: Namespace) -> None:
    """Start a store with the history in a plain Parquet table, which is left as it is."""
    _store(spark, options).adopt(options.history)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge a store's small files."""
    upkeep.compact(_store(spark, options))


def _thin(spark: SparkSession, options: Namespace) -> None:
    """Thin a store's final history to a row per series and date, and print its size before and after."""
    print(
        retention.downsample_store(
            _store(spark, options), MARKETS[options.market], _resolve_clock(options)
        )
    )


def _view(spark: SparkSession, options: Namespace) -> None:
    """Show a store to plain SQL as a partitioned view in the catalog, which every later write keeps current."""
    _store(spark, options).create_view(options.name)


def _statement(spark: SparkSession, options: Namespace) -> None:
    """Print a dashboard panel as plain SQL over the views of a market's stores."""
    print(build_panel_statement(options.panel, MARKETS[options.market], options.views))


def _obsolete(spark: SparkSession, options: Namespace) -> None:
    """Print the folders that a store no longer needs. Safe while a job is writing to it."""
    for folder in _store(spark, options).obsolete_folders(options.keep_versions):
        print(folder)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a data folder."""
    query = QUERIES[options.name]
    given = {
        name: value
        for name in ("clock", "start", "end", "model_id")
        if (value := getattr(options, name))
    }
    if unknown := given.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} takes no {', '.join(sorted(unknown))}")
    _write_or_show(query(spark, options.data_dir, **given), options)


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Show one panel of a market's dashboard. The time range is open unless it is given."""
    tables = Tables(spark, options.data_dir, MARKETS[options.market])
    bounds = (None, None) if options.panel == "models" else (options.start, options.end)
    stored = tables.positions(*bounds), tables.returns(*bounds)
    _write_or_show(
        Dashboard(*stored, tables.submissions(), options.model_id, *bounds).panel(
            options.panel
        ),
        options,
    )


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_job(spark: SparkSession, options: Namespace) -> Job:
    inputs = _build_input_source("submissions", options), _build_input_source(
        "bars", options
    )
    market = MARKETS[options.market]
    if options.execution_delay is not None:
        if market is not CRYPTO:
            raise SystemExit("Only the crypto job takes an execution delay")
        market = replace(market, execution_delay=options.execution_delay)
    return Job(
        spark,
        market,
        Locations(*inputs, options.positions, options.returns, options.views),
    )


def _build_change_log(job: Job, options: Namespace) -> ChangeLog | None:
    return ChangeLog(job, options.changes) if options.changes else None


def _store(spark: SparkSession, options: Namespace) -> Store:
    return STORE_FACTORIES[options.table](spark, options.path, MARKETS[options.market])


def _build_source(location: str, options: Namespace) -> Source:
    return Source(location, options.kind, dict(options.option), dict(options.column))


def _build_input_source(name: str, options: Namespace) -> Source:
    """One of a job's two inputs. Its own settings go before those for both."""
    own = {
        part: getattr(options, f"{name}_{part}")
        for part in ("kind", "option", "column", "absent")
    }
    settings = dict(options.option + own["option"]), dict(
        options.column + own["column"]
    )
    return Source(
        getattr(options, name), own["kind"] or options.kind, *settings, own["absent"]
    )


def _resolve_clock(options: Namespace) -> datetime:
    return options.clock or datetime.now(timezone.utc)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    settings = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    parser = ArgumentParser(prog="trackrecord", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--conf", help="a Spark setting", **settings)
    parser.add_argument("--log-level", default="INFO")
    commands = parser.add_subparsers(required=True)

    market, reading, inputs, stores, clock, streaming = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    market.add_argument("market", choices=MARKETS)
    reading.add_argument(
        "--kind", choices=SOURCE_KINDS, default="parquet", help="the kind of the inputs"
    )
    reading.add_argument(
        "--option", help="an option for reading the inputs", **settings
    )
    reading.add_argument(
        "--column",
        help="a column that the inputs name differently, such as seq=id",
        **settings,
    )
    for name in ("submissions", "bars"):
        inputs.add_argument(
            f"--{name}", required=True, help=f"location of the raw {name}"
        )
        inputs.add_argument(
            f"--{name}-kind", choices=SOURCE_KINDS, help=f"--kind for the {name} alone"
        )
        inputs.add_argument(
            f"--{name}-option", help=f"--option for the {name} alone", **settings
        )
        inputs.add_argument(
            f"--{name}-column", help=f"--column for the {name} alone", **settings
        )
        inputs.add_argument(
            f"--{name}-absent",
            nargs="+",
            default=[],
            metavar="COLUMN",
            help="columns that they lack",
        )
    stores.add_argument(
        "--views",
        metavar="PREFIX",
        help="keep the catalog views PREFIX_positions and PREFIX_returns",
    )
    stores.add_argument(
        "--execution-delay",
        type=_seconds,
        help="trade each target this many seconds after it arrived",
    )
    inputs.add_argument("--returns", required=True, help="folder of the return store")
    stores.add_argument(
        "--positions", required=True, help="folder of the position store"
    )
    clock.add_argument(
        "--clock", type=datetime.fromisoformat, help="the time of the run"
    )
    streaming.add_argument(
        "--folder", required=True, help="folder for the stream's tables and checkpoint"
    )
    streaming.add_argument(
        "--every",
        type=_seconds,
        help="seconds between batches; without it, stop when drained",
    )

    def add(
        command: Callable[[SparkSession, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = command.__doc__
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            parents=parents,
            help=summary,
            description=summary,
        )
        added.set_defaults(command=command)
        return added

    timing = add(_run, market, reading, inputs, stores).add_mutually_exclusive_group()
    timing.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="the time of the run; by default now",
    )
    timing.add_argument(
        "--repeat", action="store_true", help="run again every five minutes"
    )

    restate = add(_restate, market, reading, inputs, stores, clock)
    restate.add_argument(
        "--folder",
        required=True,
        help="folder that keeps all loads; the first is the whole history",
    )
    restate.add_argument(
        "--bars-revision",
        help="any name for the state of the bars; if unchanged, they are not read",
    )
    restate.add_argument(
        "--output",
        help="new folder for the report; without it, the first rows are shown",
    )
    for restating in restate, add(
        _refresh, market, reading, inputs, stores, clock, streaming
    ):
        restating.add_argument(
            "--changes", help="folder of a log of every row that changes in the stores"
        )

    stream = add(_stream, reading, streaming)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "inputs", nargs="+", help="folders into which the input files arrive"
    )

    dates = add(_backfill, reading, inputs, clock)
    dates.add_argument("--first-date", type=date.fromisoformat)
    dates.add_argument("--last-date", type=date.fromisoformat)

    load = add(_ingest, market, reading)
    load.add_argument("table", choices=("submissions", "bars"))
    load.add_argument("load", help="location of the raw rows")
    load.add_argument("folder", help="folder of the clean tables")

    adopt, compact, obsolete, view = (
        add(command, market) for command in (_adopt, _compact, _obsolete, _view)
    )
    for upkeep_command in adopt, compact, obsolete, view, add(_thin, market, clock):
        upkeep_command.add_argument("table", choices=STORE_FACTORIES)
        upkeep_command.add_argument("path", help="folder of the store")
    adopt.add_argument("history", help="location of the plain table")
    obsolete.add_argument(
        "--keep-versions",
        type=int,
        default=2,
        help="recent versions that may still have readers",
    )
    view.add_argument("name", help="name of the view")

    statement = add(_statement, market)
    statement.add_argument("panel", choices=STATEMENTS)
    statement.add_argument(
        "views",
        metavar="PREFIX",
        help="the views are PREFIX_positions and PREFIX_returns",
    )

    query = add(_query, clock)
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    panel = add(_dashboard, market)
    panel.add_argument("panel", choices=PANELS)
    for report in query, panel:
        report.add_argument(
            "data_dir", help="folder with the <market>_<table>.parquet tables"
        )
        report.add_argument("--start", type=datetime.fromisoformat)
        report.add_argument("--end", type=datetime.fromisoformat)
        report.add_argument("--model-id")
        report.add_argument(
            "--output",
            help="new folder for the result; without it, the first rows are shown",
        )
    return parser
