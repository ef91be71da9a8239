"""Runs the jobs from the command line: ``python -m partsflow <job> --help``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from partsflow.functions.dates import year_end
from partsflow.operators.demand import ForecastSettings
from partsflow.operators.forecasting import MODELS
from partsflow.plans import (
    fitment_review,
    forecast_job,
    ingest,
    market_history,
    market_job,
    quarantine,
    sizing,
    upkeep,
)
from partsflow.plans.release import MAX_FAULTY_SHARE, release_metrics
from partsflow.queries import (
    fitment,
    forecast,
    market,
    quality,
    relations,
    steps,
    streams,
    warranty,
)
from partsflow.queries import upkeep as upkeep_queries
from partsflow.session import get_session
from partsflow.sources.inputs import Sources, stream_source
from partsflow.sources.warehouse import SESSION_CATALOG, Warehouse
from partsflow.streaming.claims import stream_claim_totals
from partsflow.streaming.sales import stream_market_share, stream_monthly_demand
from partsflow.streaming.vehicles import stream_applicability

QUERY_MODULES = (
    fitment,
    market,
    quality,
    warranty,
    relations,
    forecast,
    upkeep_queries,
    streams,
    steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of a session and a folder in :mod:`partsflow.queries`, by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }


class Jobs:
    """One method per command. Each returns the summary that is printed as JSON."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options

    @property
    def sources(self) -> Sources:
        if self.options.sources:
            return Sources.in_folder(self.spark, self.options.sources)
        return Sources.in_schema(self.spark, self.options.source_schema)

    @property
    def warehouse(self) -> Warehouse:
        options = self.options
        return Warehouse(
            self.spark,
            options.catalog,
            options.schema,
            options.location,
            options.format,
        )

    @property
    def _history(self) -> tuple[str, tuple[str, str, str]]:
        options = self.options
        return options.history_table, (
            options.series_column,
            options.date_column,
            options.target_column,
        )

    def _published(self, table: str) -> DataFrame | None:
        return self.warehouse.read(table) if self.options.from_published else None

    def market(self) -> dict:
        """Match, check the matcher, size the market and publish the nine layer tables."""
        options = self.options
        return self._previewed(
            market_job.run_market_job(
                self.sources, self.warehouse, options.year, options.write
            )
        )

    def demo(self) -> dict:
        """Run the market job on invented sources."""
        options = self.options
        return self._previewed(
            market_job.run_demo_job(
                self.warehouse,
                options.vehicles,
                options.parts,
                options.year,
                options.write,
            )
        )

    def _previewed(self, run: market_job.MarketRun) -> dict:
        if self.options.show:
            run.top(self.options.show).show(self.options.show, truncate=False)
        return run.summary

    def applicability(self) -> dict:
        """Publish the matches of one day."""
        options = self.options
        return _rows(
            market_job.publish_applicability(
                self.sources, self.warehouse, options.as_of, options.small_rules
            )
        )

    def reconcile(self) -> dict:
        """Check the matcher against the exhaustive one on the audit sample."""
        return (
            market_job.record_reconciliation(
                self.sources, self.warehouse, self.options.as_of
            )
            .first()
            .asDict()
        )

    def audit(self) -> dict:
        """Explain where the decisions of a trusted system differ from the rules."""
        return _rows(
            fitment_review.publish_decision_audit(
                self.sources, self.warehouse, self.options.as_of
            )
        )

    def exclusions(self) -> dict:
        """Publish the matches of one day, marking those that an exclusion rule withdraws."""
        return _rows(
            fitment_review.publish_after_exclusions(
                self.sources, self.warehouse, self.options.as_of
            )
        )

    def strict(self) -> dict:
        """Quarantine faulty rates and unrated vehicles, and publish metrics without them."""
        sources = self.sources
        warehouse = self.warehouse
        year = self.options.year
        uncovered = quarantine.quarantine_uncovered_ages(sources, warehouse, year)
        return {
            **_rows(quarantine.publish_strict_metrics(sources, warehouse, year)),
            "uncovered": uncovered.count(),
        }

    def sketches(self) -> dict:
        """Publish combinable summaries of the eligible vehicles."""
        return _rows(
            sizing.publish_vehicle_sketches(
                self.sources, self.warehouse, self.options.year
            )
        )

    def backfill(self) -> dict:
        """Build the metrics of a range of years, skipping those that are finished."""
        options = self.options
        return _rows(
            market_history.backfill_years(
                self.sources, self.warehouse, *options.years, redo=options.redo
            )
        )

    def restate(self) -> dict:
        """Restate a closed year for the lines that were loaded after the close."""
        sources = self.sources
        year = self.options.year
        closed_at = self.options.closed_at
        published = self._published(market_job.METRICS_TABLE)
        closed = market_history.close_year(
            sources, self.warehouse, year, closed_at, published
        )
        return _rows(
            market_history.restate_late_actuals(sources, closed, year, closed_at)
        )

    def release(self) -> dict:
        """Release the metrics as of each cutoff, unless too many of the newly loaded lines are faulty."""
        options = self.options
        log = release_metrics(
            self.sources,
            self.warehouse,
            options.year,
            options.cutoffs,
            options.max_faulty_share,
        )
        return {
            "releases": {
                row.cutoff.isoformat(): row.status
                for row in log.orderBy("cutoff").collect()
            }
        }

    def demand(self) -> dict:
        """Publish the monthly demand history from sale lines."""
        return _rows(
            forecast_job.publish_monthly_demand(self.sources.sales, self.warehouse)
        )

    def forecast(self) -> dict:
        """Backtest the models on the published demand history, and publish their forecasts."""
        options = self.options
        settings = ForecastSettings(
            **{
                field.name: getattr(options, field.name)
                for field in fields(ForecastSettings)
            }
        )
        run = forecast_job.run_forecast_job(
            self.warehouse,
            options.models,
            settings,
            options.run_id,
            options.use_case,
            *self._history,
            options.floor,
        )
        return {
            "run_id": run.run_id,
            "models": [
                row.asDict() for row in run.ranking.orderBy("model_rank").collect()
            ],
        }

    def plan(self) -> dict:
        """Publish forecasts for the series, the markets and their total that add up."""
        return _rows(forecast_job.publish_demand_plan(self.warehouse, *self._history))

    def ingest(self) -> dict:
        """Load new extract lines into the bronze and quarantine tables."""
        loaded = ingest.load_extracts(
            self.sources.extract_lines, self.warehouse, self.options.kind
        )
        return {
            "accepted": loaded.accepted.count(),
            "rejected": loaded.rejected.count(),
        }

    def merge(self) -> dict:
        """Work what has arrived since the last run into a stored table."""
        return _rows(
            _MERGES[self.options.table](
                self.sources, self.warehouse, self.options.batches
            )
        )

    def refresh(self) -> dict:
        """Update the stored matches for the rule and vehicle changes."""
        published = self._published(market_job.APPLICABILITY_TABLE)
        return _rows(
            upkeep.refresh_applicability(
                self.sources, self.warehouse, self.options.as_of, published
            )
        )

    def stream(self) -> dict:
        """Keep a table current as files are added to a source."""
        options = self.options
        sources = self.sources
        warehouse = self.warehouse
        rows = stream_source(
            self.spark, options.sources, _STREAMING_SOURCES[options.table]
        )
        if options.table == "applicability":
            live = stream_applicability(
                rows,
                sizing.get_rules_for_year(sources, options.year),
                warehouse,
                options.every,
            )
        elif options.table == "share":
            potential = sizing.compute_potential_for_year(sources, options.year)
            live = stream_market_share(
                rows, potential, warehouse, options.year, options.every
            )
        elif options.table == "demand":
            live = stream_monthly_demand(rows, warehouse, options.every)
        else:
            live = stream_claim_totals(rows, warehouse, options.every)
        return _rows(live.result())

    def query(self) -> dict:
        """Run one of the queries, and show or save its rows."""
        options = self.options
        rows = all_queries()[options.name](self.spark, options.sources)
        if options.output:
            rows.write.parquet(options.output)
        else:
            rows.show(options.show, truncate=False)
        return {"query": options.name, "output": options.output}


_MERGES = {
    "rules": upkeep.merge_rule_changes,
    "vehicles": upkeep.merge_vehicle_changes,
    "claims": upkeep.upsert_claim_lines,
    "rule-history": upkeep.record_rule_history,
}

_STREAMING_SOURCES = {
    "applicability": "vehicle_changes",
    "share": "commercial_sales",
    "demand": "commercial_sales",
    "claims": "warranty_claims",
}


def _rows(stored: DataFrame) -> dict:
    return {"rows": stored.count()}


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _shared_options() -> dict[str, argparse.ArgumentParser]:
    groups = ("folder", "sources", "target", "year", "day", "run", "start", "history")
    shared = {name: argparse.ArgumentParser(add_help=False) for name in groups}
    folder_help = "folder that holds <table>.parquet for each source"
    shared["folder"].add_argument("--sources", required=True, help=folder_help)
    origin = shared["sources"].add_mutually_exclusive_group(required=True)
    origin.add_argument("--sources", help=folder_help)
    origin.add_argument(
        "--source-schema", help="catalog schema that holds the sources as tables"
    )
    shared["target"].add_argument("--catalog", default=SESSION_CATALOG)
    shared["target"].add_argument("--schema", default="partsflow")
    shared["target"].add_argument(
        "--location", help="where a new schema keeps its files"
    )
    shared["target"].add_argument(
        "--format",
        default="parquet",
        help="format of the tables that are written whole",
    )
    shared["year"].add_argument("--year", type=int, default=market_job.REPORTING_YEAR)
    shared["day"].add_argument(
        "--as-of", type=date.fromisoformat, default=year_end(market_job.REPORTING_YEAR)
    )
    shared["run"].add_argument(
        "--write", action="store_true", help="publish the tables; off by default"
    )
    shared["run"].add_argument(
        "--show",
        type=int,
        default=0,
        metavar="N",
        help="print the N rows with most potential",
    )
    shared["start"].add_argument(
        "--from-published",
        action="store_true",
        help="start from the market job's table instead of rebuilding it",
    )
    shared["history"].add_argument(
        "--history-table", default=forecast_job.HISTORY_TABLE
    )
    for role, column in zip(("series", "date", "target"), forecast_job.HISTORY_COLUMNS):
        shared["history"].add_argument(f"--{role}-column", default=column)
    return shared


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="partsflow", description="Spare-parts analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    shared = _shared_options()

    def command(job: Callable, *uses: str) -> argparse.ArgumentParser:
        parents = [shared[name] for name in uses]
        options = commands.add_parser(
            job.__name__, parents=parents, help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        return options

    command(Jobs.market, "sources", "target", "year", "run")

    options = command(Jobs.demo, "target", "year", "run")
    options.add_argument("--vehicles", type=int, default=market_job.DEMO_VEHICLES)
    options.add_argument("--parts", type=int, default=market_job.DEMO_PARTS)

    options = command(Jobs.applicability, "sources", "target", "day")
    options.add_argument(
        "--small-rules",
        action="store_true",
        help="broadcast the live rules if they prove small",
    )

    command(Jobs.reconcile, "sources", "target", "day")
    command(Jobs.audit, "sources", "target", "day")
    command(Jobs.exclusions, "sources", "target", "day")
    command(Jobs.strict, "sources", "target", "year")
    command(Jobs.sketches, "sources", "target", "year")

    options = command(Jobs.backfill, "sources", "target")
    options.add_argument(
        "--years", type=int, nargs=2, required=True, metavar=("FIRST", "LAST")
    )
    options.add_argument(
        "--redo", action="store_true", help="build finished years again"
    )

    options = command(Jobs.restate, "sources", "target", "year", "start")
    options.add_argument(
        "--closed-at",
        type=_instant,
        required=True,
        help="ISO time of the close; UTC unless it says",
    )

    options = command(Jobs.release, "sources", "target", "year")
    options.add_argument(
        "--cutoffs", type=date.fromisoformat, nargs="+", required=True, metavar="DAY"
    )
    options.add_argument("--max-faulty-share", type=float, default=MAX_FAULTY_SHARE)

    command(Jobs.demand, "sources", "target")

    options = command(Jobs.forecast, "target", "history")
    options.add_argument(
        "--models", nargs="+", choices=list(MODELS), default=list(MODELS)
    )
    options.add_argument(
        "--floor", type=float, help="publish no forecast below this; off by default"
    )
    options.add_argument("--run-id")
    options.add_argument("--use-case", default=forecast_job.USE_CASE)
    for field in fields(ForecastSettings):
        options.add_argument(
            f"--{field.name.replace('_', '-')}", type=int, default=field.default
        )

    command(Jobs.plan, "target", "history")
    command(Jobs.ingest, "sources", "target").add_argument(
        "kind", choices=list(ingest.PARSERS)
    )

    options = command(Jobs.merge, "sources", "target")
    options.add_argument("table", choices=list(_MERGES))
    options.add_argument("--batches", type=int, default=upkeep.DEFAULT_BATCH_COUNT)

    command(Jobs.refresh, "sources", "target", "day", "start")

    options = command(Jobs.stream, "folder", "target", "year")
    options.add_argument("table", choices=list(_STREAMING_SOURCES))
    options.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )

    options = command(Jobs.query, "folder")
    options.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    options.add_argument("--output", help="new folder to save the rows to as Parquet")
    options.add_argument(
        "--show",
        type=int,
        default=25,
        metavar="N",
        help="rows to print if they are not saved",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    summary = options.job(
        Jobs(SparkSession.getActiveSession() or get_session(), options)
    )
    print(json.dumps({"status": "success", **summary}))
