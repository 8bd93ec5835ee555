"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from functools import cached_property
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from skyledger import queries
from skyledger.functions.dates import LOOKBACK_DAYS, utc_timestamp_literal
from skyledger.operators.coverage import find_backfill_ranges
from skyledger.operators.forecast import (
    DEFAULT_METHOD,
    HORIZON_DAYS,
    INTERVAL_LEVEL,
    METHODS,
)
from skyledger.operators.loads import get_latest_readings
from skyledger.operators.observations import city_days
from skyledger.operators.payloads import responses_to_loads
from skyledger.operators.requests import plan_requests, build_requests
from skyledger.plans import (
    backfill,
    curate,
    forecast,
    housekeeping,
    migrate,
    nightly,
    shadow,
    staging,
    upsert,
)
from skyledger.plans.fetch import recorded_responses, run_fetch
from skyledger.plans.ingest import run_ingest
from skyledger.plans.raw import RAW, RAW_MINMAX, refresh_raw_table
from skyledger.plans.snapshot import repair_history, run_snapshot, stored_history
from skyledger.plans.transform import rebuild_views, run_transform
from skyledger.plans.worksheet import run_worksheet
from skyledger.schemas import MEASURES, TARGETS
from skyledger.session import build_session
from skyledger.sources.archive import (
    FetchPolicy,
    HttpTransport,
    replay_recording,
    with_recorded_responses,
)
from skyledger.sources.inputs import read_input
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import (
    alerts,
    history,
    ingest,
    landing,
    metrics,
    monitor,
    outages,
    runner,
    summary,
)


@dataclass
class Run:
    """Context for one CLI invocation: the parsed options, input tables and warehouse."""

    options: argparse.Namespace
    session: SparkSession | None = None

    @cached_property
    def spark(self) -> SparkSession:
        """The provided Spark session, or a new one created lazily."""
        return self.session or build_session()

    def required(self, option: str) -> str:
        """Return the value of a required global option, or exit if it is not set."""
        if not (value := getattr(self.options, option)):
            raise SystemExit(f"{self.options.command} needs --{option}")
        return value

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse that the job reads and writes."""
        return Warehouse(self.spark, self.required("warehouse"), self.options.namespace)

    def input(self, name: str) -> DataFrame:
        """Read an input table from the data directory."""
        return read_input(self.spark, self.required("data"), name)

    def responses(self) -> DataFrame:
        """Read the responses that ``fetch`` recorded in the warehouse, falling back to the data directory."""
        responses_table = recorded_responses(self.warehouse)
        return (
            responses_table.read()
            if responses_table.partitions()
            else self.input("archive_responses")
        )

    def deliver(self, result: DataFrame, subdir: str = "") -> None:
        """Write a result to the output directory as Parquet, or show its first rows if no directory is set."""
        if self.options.output:
            result.write.parquet(f"{self.options.output}/{subdir}")
        else:
            result.show()

    def fetch(self, requests: DataFrame) -> None:
        """Send the requests that have coordinates to the archive API and record the responses."""
        options = self.options
        transport = HttpTransport(self.required("url"), options.timeout)
        policy = FetchPolicy(options.workers, options.rate)
        run_fetch(
            self.warehouse,
            requests.where("sendable"),
            transport,
            policy,
            options.retry_failed,
        )


_STREAMS: dict[str, Callable[[Run], runner.StreamJob]] = {
    "ingest": lambda run: ingest.JOB,
    "outages": lambda run: outages.JOB,
    "land": lambda run: landing.JOB,
    "history": lambda run: history.JOB,
    "metrics": lambda run: metrics.JOB,
    "summary": lambda run: summary.JOB,
    "monitor": lambda run: monitor.JOB,
    "breaches": lambda run: alerts.build_alert_job(run.input("issued_forecasts")),
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``skyledger.queries``, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if module.name != "common"
    )
    return {
        name: function
        for module in (
            import_module(f"{queries.__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _fetch(run: Run) -> None:
    """Call the archive API for every location and record the responses."""
    locations = run.input("locations")
    as_of = run.options.as_of
    days = run.options.days
    if run.options.recorded:
        policy = FetchPolicy.for_replay(run.options.workers)
        requests = with_recorded_responses(
            plan_requests(locations, as_of, days),
            run.input("archive_responses"),
            policy,
        )
        run_fetch(
            run.warehouse, requests, replay_recording, policy, run.options.retry_failed
        )
    elif run.options.only_holes:
        days_table = upsert.stored_days(run.warehouse)
        existing_days = (
            days_table.read()
            if days_table.partitions()
            else city_days(run.warehouse.read(RAW))
        )
        run.fetch(
            materialize(
                build_requests(
                    find_backfill_ranges(existing_days, locations, as_of, days)
                )
            )
        )
    else:
        run.fetch(plan_requests(locations, as_of, days))


def _ingest(run: Run) -> None:
    """Overwrite the raw table with one nightly run's responses and rebuild the views."""
    options = run.options
    run_ingest(
        run.warehouse,
        run.input("locations"),
        run.responses(),
        options.as_of,
        options.days,
        options.strict,
    )


def _export_csv(run: Run) -> None:
    """Export one nightly run's responses as the staging CSV."""
    options = run.options
    locations = run.input("locations")
    staging.export_csv(
        run.warehouse,
        locations,
        run.responses(),
        options.as_of,
        options.folder,
        options.days,
    )


def _load_csv(run: Run) -> None:
    """Overwrite the raw table with the valid rows from a directory of CSV files."""
    staging.load_csv(run.warehouse, run.options.folder)


def _load_tables(run: Run) -> None:
    """Overwrite the raw table with the observations in the data directory."""
    refresh_raw_table(run.warehouse, run.input("observations"))
    if run.options.with_minimums:
        run.warehouse.materialize_table(RAW_MINMAX, run.input("minmax_observations"))


def _transform(run: Run) -> int:
    """Rebuild the views and validate their keys; exit with code 1 if a check fails."""
    report = run_transform(run.warehouse)
    report.results.show(truncate=False)
    return 0 if report.passed else 1


def _snapshot(run: Run) -> None:
    """Merge the raw table into the change history."""
    run_snapshot(run.warehouse, run.options.run_time)


def _repair_history(run: Run) -> None:
    """Repair overlaps, gaps and duplicates in the change history, and quarantine unrepairable rows."""
    repair_history(run.warehouse)


def _train(run: Run) -> None:
    """Fit and store a model per city and target."""
    forecast.train_models(
        run.warehouse, run.warehouse.read(RAW), run.options.targets, run.options.method
    )


def _predict(run: Run) -> None:
    """Overwrite the forecast table with predictions from the stored models."""
    lower_bounds = {"precipitation": 0.0} if run.options.no_negative_rain else None
    forecast.predict(
        run.warehouse, run.options.periods, run.options.level, lower_bounds
    )


def _forecast(run: Run) -> None:
    """Train, predict and overwrite the final table."""
    forecast.run_forecast(
        run.warehouse, run.options.targets, run.options.periods, run.options.method
    )


def _worksheet(run: Run) -> None:
    """Forecast for the selected cities and output the stacked and collapsed reports, newest first."""
    options = run.options
    reports = run_worksheet(
        run.warehouse,
        options.cities or run.input("locations"),
        options.periods,
        options.level,
    )
    run.deliver(reports.stacked, "stacked")
    run.deliver(reports.collapsed, "collapsed")


def _shadow(run: Run) -> None:
    """Backtest our model against the external provider's past forecasts and compare the errors."""
    history_table = stored_history(run.warehouse)
    observation_history = (
        history_table.read()
        if history_table.partitions()
        else run.input("observation_history")
    )
    issued_forecasts = run.input("issued_forecasts")
    actuals = run.warehouse.read(RAW)
    run.deliver(
        shadow.run_shadow(
            run.warehouse,
            observation_history,
            issued_forecasts,
            actuals,
            run.options.method,
        )
    )


def _nightly(run: Run) -> None:
    """Run the incomplete nightly stages for a date range; with --url, fetch the responses first."""
    options = run.options
    locations = run.input("locations")
    start_date = options.since or options.as_of
    if options.url:
        for offset in range((options.as_of - start_date).days + 1):
            run.fetch(
                plan_requests(
                    locations, start_date + timedelta(days=offset), options.days
                )
            )
    nightly.run_nights(
        run.warehouse,
        locations,
        run.responses(),
        start_date,
        options.as_of,
        options.days,
        options.stop_after,
    )


def _merge_loads(run: Run) -> None:
    """Upsert loads into the stored city-days and rolling metrics."""
    warehouse, options = run.warehouse, run.options
    fetched = (
        run.responses() if options.from_answers else run.input("observation_loads")
    )
    if options.since:
        fetched = fetched.where(
            fetched["fetched_at"]
            >= utc_timestamp_literal(datetime.combine(options.since, time.min))
        )
    batches = materialize(
        responses_to_loads(fetched)
        if options.from_answers
        else get_latest_readings(fetched)
    )
    if not upsert.stored_days(warehouse).partitions():
        upsert.seed_days(warehouse, warehouse.read(RAW))
    if not upsert.stored_metrics(warehouse).partitions():
        upsert.seed_metrics(warehouse, warehouse.read(RAW))
    upsert.merge_loads(warehouse, batches)
    upsert.refresh_metrics(warehouse, batches)


def _backfill(run: Run) -> None:
    """Backfill missing days and values from the recorded responses without overwriting existing values."""
    if not backfill.backfilled_days(run.warehouse).partitions():
        backfill.seed_backfill(run.warehouse, run.warehouse.read(RAW))
    backfill.run_backfill(run.warehouse, run.responses(), run.options.as_of)


def _migrate(run: Run) -> None:
    """Maintain a city-day table whose schema includes the daily minimum, and apply the loads to it."""
    inputs = (
        run.warehouse.read(RAW),
        run.input("minmax_observations"),
        run.input("observation_loads"),
    )
    migrate.run_migration(run.warehouse, *inputs)


def _curate(run: Run) -> None:
    """Publish the raw table's plausible rows, matched to the listed cities, with one row per city and day."""
    curate.publish_curated(run.warehouse, run.input("locations"))


def _retain(run: Run) -> None:
    """Retain raw rows within the lookback window and move the rest to a table of expired rows."""
    housekeeping.apply_retention(run.warehouse, run.options.as_of, run.options.days)


def _clean(run: Run) -> None:
    """Quarantine implausible raw rows and deduplicate the rest by city and day."""
    housekeeping.quarantine_rows(run.warehouse, run.warehouse.read(RAW))
    housekeeping.deduplicate_observations(
        run.warehouse, run.warehouse.read(housekeeping.CLEAN)
    )


def _archive(run: Run) -> None:
    """Write months of the raw table to the long-term archive."""
    housekeeping.archive_months(
        run.warehouse, run.warehouse.read(RAW), run.options.months
    )


def _superseded(run: Run) -> None:
    """List the directories that are no longer referenced by any table."""
    print(*run.warehouse.superseded(), sep="\n")


def _stream(run: Run) -> None:
    """Run a streaming job that updates tables as Parquet files land in a directory."""
    job = _STREAMS[run.options.job](run)
    runner.start(
        job, run.warehouse, run.options.folder, run.options.every
    ).awaitTermination()


def _sql(run: Run) -> None:
    """Run a SQL statement over the warehouse's tables and views."""
    run.warehouse.publish_all()
    if run.warehouse.exists(RAW):
        rebuild_views(run.warehouse)
        forecast.publish_series_view(run.warehouse)
    run.deliver(run.spark.sql(run.options.statement))


def _query(run: Run) -> None:
    """Run a built-in query over the data directory."""
    run.deliver(
        get_builtin_queries()[run.options.name](run.spark, run.required("data"))
    )


def _queries(run: Run) -> None:
    """List the built-in queries and their descriptions."""
    for name, query in get_builtin_queries().items():
        print(f"{name}: {query.__doc__}")


_NIGHT = ("--as-of", "--days")
_ARCHIVE = ("--url", "--workers", "--rate", "--timeout", "--retry-failed")
_COMMANDS = {
    "fetch": (_fetch, *_NIGHT, *_ARCHIVE, "--only-holes", "--recorded"),
    "ingest": (_ingest, *_NIGHT, "--strict"),
    "export-csv": (_export_csv, "folder", *_NIGHT),
    "load-csv": (_load_csv, "folder"),
    "load-tables": (_load_tables, "--with-minimums"),
    "transform": (_transform,),
    "snapshot": (_snapshot, "--run-time"),
    "repair-history": (_repair_history,),
    "train": (_train, "--targets", "--method"),
    "predict": (_predict, "--periods", "--level", "--no-negative-rain"),
    "forecast": (_forecast, "--targets", "--method", "--periods"),
    "worksheet": (_worksheet, "--cities", "--periods", "--level", "--output"),
    "shadow": (_shadow, "--method", "--output"),
    "nightly": (_nightly, *_NIGHT, "--since", "--stop-after", *_ARCHIVE),
    "merge-loads": (_merge_loads, "--from-answers", "--since"),
    "backfill": (_backfill, "--as-of"),
    "migrate": (_migrate,),
    "curate": (_curate,),
    "retain": (_retain, *_NIGHT),
    "clean": (_clean,),
    "archive": (_archive, "--months"),
    "superseded": (_superseded,),
    "stream": (_stream, "job", "folder", "--every"),
    "sql": (_sql, "statement", "--output"),
    "query": (_query, "name", "--output"),
    "queries": (_queries,),
}


def _build_argument_specs(now: datetime) -> dict[str, dict]:
    return {
        "folder": {"help": "the folder of files to read or write"},
        "job": {"choices": _STREAMS},
        "name": {
            "choices": get_builtin_queries(),
            "metavar": "name",
            "help": "as the queries command lists it",
        },
        "statement": {"help": "such as: SELECT * FROM weather.weather_summary"},
        "--as-of": {
            "type": date.fromisoformat,
            "default": now.date(),
            "help": "last day; today in UTC",
        },
        "--since": {
            "type": date.fromisoformat,
            "help": "first night to run, or first fetch date to merge",
        },
        "--days": {
            "type": int,
            "default": LOOKBACK_DAYS,
            "help": "how far to look back",
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "in UTC; now",
        },
        "--stop-after": {"choices": nightly.STAGES, "default": nightly.STAGES[-1]},
        "--strict": {
            "action": "store_true",
            "help": "fail on any invalid answer or city without data",
        },
        "--url": {"help": "address of the daily weather archive"},
        "--workers": {
            "type": int,
            "default": FetchPolicy.workers,
            "help": "tasks that call the archive",
        },
        "--rate": {
            "type": float,
            "default": FetchPolicy.calls_per_second,
            "help": "calls per second in all",
        },
        "--timeout": {
            "type": float,
            "default": HttpTransport.timeout_seconds,
            "help": "seconds per call",
        },
        "--retry-failed": {
            "action": "store_true",
            "help": "ask again where an earlier run got no valid answer",
        },
        "--recorded": {
            "action": "store_true",
            "help": "answer the night's requests from the data folder's calls",
        },
        "--cities": {"nargs": "+", "help": "exact names; all listed locations"},
        "--only-holes": {
            "action": "store_true",
            "help": "ask only for days that are missing",
        },
        "--from-answers": {
            "action": "store_true",
            "help": "merge recorded answers instead of load batches",
        },
        "--with-minimums": {
            "action": "store_true",
            "help": "also load the table with daily minimums",
        },
        "--targets": {"nargs": "+", "choices": MEASURES, "default": TARGETS},
        "--method": {"choices": METHODS, "default": DEFAULT_METHOD},
        "--periods": {"type": int, "default": HORIZON_DAYS, "help": "days to forecast"},
        "--level": {
            "type": float,
            "default": INTERVAL_LEVEL,
            "help": "coverage of the intervals",
        },
        "--no-negative-rain": {
            "action": "store_true",
            "help": "hold precipitation forecasts at 0 or above",
        },
        "--months": {
            "nargs": "+",
            "help": "yyyy-MM or undated; every month in the raw table",
        },
        "--every": {
            "help": "keep running, with a batch at this interval, such as '5 minutes'"
        },
        "--output": {
            "help": "a new folder for the result as Parquet; otherwise its first rows are shown"
        },
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "skyledger", description="Daily weather data jobs on Apache Spark."
    )
    parser.add_argument("--data", help="folder of input tables, each as <name>.parquet")
    parser.add_argument(
        "--warehouse", help="folder on shared storage for the tables that jobs write"
    )
    parser.add_argument(
        "--namespace", default="weather", help="catalog namespace of those tables"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    argument_specs = _build_argument_specs(datetime.now(UTC))
    for name, (handler, *flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for flag in flags:
            subparser.add_argument(flag, **argument_specs[flag])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    return options.action(Run(options, spark)) or 0
