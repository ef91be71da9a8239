"""Spare-parts analytics on Spark: vehicle fitment, market sizing and demand forecasting."""

from partsflow.operators.demand import ForecastSettings
from partsflow.operators.market import calculate_market_metrics
from partsflow.operators.matching import resolve_applicability
from partsflow.operators.reconciliation import exhaustive_matches, reconcile_matchers
from partsflow.plans.market_job import run_demo_job, run_market_job
from partsflow.session import get_session
from partsflow.sources.demo import build_synthetic_sources
from partsflow.sources.inputs import Sources
from partsflow.sources.warehouse import Warehouse

__all__ = [
    "ForecastSettings",
    "Sources",
    "Warehouse",
    "build_synthetic_sources",
    "calculate_market_metrics",
    "exhaustive_matches",
    "get_session",
    "reconcile_matchers",
    "resolve_applicability",
    "run_demo_job",
    "run_market_job",
]
