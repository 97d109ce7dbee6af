"""The command line: one subcommand for each job that a scheduler or a person would start."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gustline.config import RunConfig, load_config
from gustline.plans import deliveries, flow, ingest, layers, merges, scoring, training
from gustline.queries.catalog import all_queries
from gustline.session import build_session, materialize
from gustline.sources.archive import ArchiveFolder
from gustline.sources.station_csv import read_station_history
from gustline.sources.warehouse import DeliveryWarehouse, Warehouse
from gustline.streaming.bronze import ArchiveToBronze
from gustline.streaming.hourly import HourlyWindFeed
from gustline.streaming.job import watch_forecast_log, watch_reports
from gustline.streaming.latest import LatestWindFeed
from gustline.streaming.silver import SilverFeed
from gustline.streaming.verification import ForecastVerifier, union_streams

REPORT_FEEDS = {
    "silver": SilverFeed,
    "hourly": HourlyWindFeed,
    "latest": LatestWindFeed,
}
MAX_DISPLAY_ROWS = 40


class Commands:
    """The subcommands. One that returns rows has the first of them shown."""

    def __init__(self, args: argparse.Namespace) -> None:
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(self.args.master)

    @cached_property
    def config(self) -> RunConfig:
        return load_config(*self.args.config)

    @cached_property
    def warehouse(self) -> Warehouse:
        return flow.open_warehouse(self.spark, self.config)

    @cached_property
    def delivered(self) -> DeliveryWarehouse:
        return DeliveryWarehouse(self.spark, self.warehouse.root.uri)

    @cached_property
    def master(self) -> DataFrame:
        """A copy of the stored stations, which a refresh cannot pull away from a running job."""
        return materialize(flow.read_run_stations(self.warehouse, self.config))

    def run(self) -> None:
        """Run or resume the batch flow from raw input."""
        records = flow.run_flow(
            self.spark, self.config, self.args.goal, self.args.stop_after
        )
        print(json.dumps(records, indent=2))

    def stations(self) -> DataFrame:
        """Build the station master, which all other jobs need."""
        return flow.build_stations(self.warehouse, self.config)

    def refresh_stations(self) -> DataFrame:
        """Apply a new release of the station metadata to the master."""
        release = read_station_history(self.spark, self.args.release)
        changes = merges.refresh_master(self.warehouse, release, self.config.stations)
        return changes.groupBy("change_type").count()

    def discover(self) -> DataFrame:
        """Show the archive files whose header lacks a core column."""
        return ingest.discover_archive(self.spark, self.args.root).filter(
            "size(missing_core) > 0"
        )

    def deliver(self) -> None:
        """Add one numbered delivery of raw reports to the stored layers and features."""
        raw = self.spark.read.parquet(self.args.reports)
        delay = self.args.retry_delay
        record = deliveries.apply_delivery(
            self.delivered,
            self.args.number,
            raw,
            self.master,
            self.config,
            retry_delay_s=delay,
        )
        deliveries.upsert_affected_features(
            self.delivered, self.args.number, self.master
        )
        print(json.dumps(record, indent=2))

    def correct(self) -> None:
        """Merge resent and corrected reports into the current reports and their daily wind."""
        raw = self.spark.read.parquet(self.args.reports)
        merges.apply_corrections(self.warehouse, raw, self.master, self.config)

    def backfill(self) -> None:
        """Rebuild one year of the stored layers, from the delivered or the configured reports."""
        if self.warehouse.deliveries.exists():
            deliveries.reprocess_year_from_bronze(
                self.delivered, self.master, self.config, self.args.year
            )
        else:
            flow.backfill_year(self.warehouse, self.master, self.config, self.args.year)

    def rebuild_features(self) -> None:
        """Rebuild one year of the feature table from the stored hours."""
        layers.rebuild_feature_year(
            self.warehouse, self.master, self.config, self.args.year
        )

    def train(self) -> DataFrame:
        """Train, register and compare the three model families on the stored features."""
        examples = flow.materialize_examples(self.warehouse)
        metrics = training.train_and_compare(
            self.warehouse, examples, self.config.forecast
        )
        return metrics.orderBy("horizon_h", "error_rank")

    def tune(self) -> DataFrame:
        """Try tree depths on a late slice of the train period."""
        examples = flow.materialize_examples(self.warehouse)
        return training.tune_depths(self.warehouse, examples, self.config.forecast)

    def forecast(self) -> DataFrame:
        """Forecast from each station's latest hour with a saved model version."""
        features = self.warehouse.features.read_checked()
        density = self.config.air_density
        forecasts = scoring.latest_forecasts(
            self.warehouse, features, self.args.version, density
        )
        if self.args.publish is not None:
            scoring.publish_latest(
                self.warehouse, self.args.version, self.args.publish, density
            )
        return forecasts

    def publish(self) -> None:
        """Merge one numbered batch of the forecast log into the published forecasts."""
        log, versions = map(
            self.spark.read.parquet, (self.args.log, self.args.model_versions)
        )
        merges.publish_forecasts(
            self.warehouse, self.args.number, log, versions, self.config.air_density
        )

    def verify(self) -> DataFrame:
        """Store the errors of the published forecasts against the stored hours."""
        return scoring.verify_published(self.warehouse)

    def stream_archive(self) -> None:
        """Decode the archive's new files into a bronze table."""
        job = ArchiveToBronze(self.warehouse, ArchiveFolder(self.spark, self.args.root))
        job.follow(job.new_files(), self.args.every)

    def stream_reports(self) -> None:
        """Keep a silver, hourly or latest-wind table current from a folder of raw reports."""
        job = REPORT_FEEDS[self.args.into](self.warehouse, self.master, self.config)
        job.follow(watch_reports(self.spark, self.args.reports), self.args.every)

    def stream_verification(self) -> None:
        """Verify forecasts as they and their reports arrive in two folders."""
        versions = materialize(self.spark.read.parquet(self.args.model_versions))
        job = ForecastVerifier(self.warehouse, self.master, versions, self.config)
        reports = watch_reports(self.spark, self.args.reports)
        log = watch_forecast_log(self.spark, self.args.log)
        job.follow(union_streams(reports, log), self.args.every)

    def query(self) -> DataFrame:
        """Run a ready-made query on a folder of input tables."""
        rows = all_queries()[self.args.name](self.spark, self.args.data)
        if not self.args.save:
            return rows
        rows.write.parquet(self.args.save)
        return self.spark.read.parquet(self.args.save)

    def queries(self) -> None:
        """List the ready-made queries."""
        for name, query in all_queries().items():
            print(f"{name:32}{_get_doc_summary(query)}")


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gustline", description="Wind statistics and forecasts."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, configured: bool = True, **options: type
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = _get_doc_summary(command)
        sub = subcommands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(command=command)
        if configured:
            hint = "TOML settings; a later file overrides an earlier one"
            sub.add_argument(
                "-c", "--config", action="append", required=True, help=hint
            )
        for option, kind in options.items():
            sub.add_argument(f"--{option.replace('_', '-')}", type=kind, required=True)
        return sub

    run = add(Commands.run)
    run.add_argument("--goal", choices=flow.STAGES_BY_GOAL, default="all")
    run.add_argument(
        "--stop-after", choices=flow.STAGES_BY_GOAL["all"], metavar="STAGE"
    )
    add(Commands.stations)
    add(Commands.refresh_stations, release=str)
    add(Commands.discover, configured=False, root=str)
    deliver = add(Commands.deliver, number=int, reports=str)
    deliver.add_argument("--retry-delay", type=float, default=300.0, metavar="SECONDS")
    add(Commands.correct, reports=str)
    add(Commands.backfill, year=int)
    add(Commands.rebuild_features, year=int)
    add(Commands.train)
    add(Commands.tune)
    forecast = add(Commands.forecast, version=int)
    forecast.add_argument(
        "--publish", type=int, metavar="NUMBER", help="as this batch of the log"
    )
    add(Commands.publish, number=int, log=str, model_versions=str)
    add(Commands.verify)

    archive = add(Commands.stream_archive, root=str)
    reports = add(Commands.stream_reports, reports=str)
    reports.add_argument("--into", choices=REPORT_FEEDS, required=True)
    verification = add(
        Commands.stream_verification, reports=str, log=str, model_versions=str
    )
    for stream in (archive, reports, verification):
        stream.add_argument(
            "--every", help='such as "5 minutes"; without it, catch up and stop'
        )

    query = add(Commands.query, configured=False, data=str)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("--save", help="a new folder for the whole result, as Parquet")
    add(Commands.queries, configured=False)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gustline").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    rows = args.command(Commands(args))
    if rows is not None:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)
