"""Steps for computing a year's market potential from the sources, shared by most market jobs and reports."""

from pyspark.sql import DataFrame

from partsflow.functions.dates import year_end
from partsflow.operators import market, matching, sketches
from partsflow.sources.inputs import Sources
from partsflow.sources.warehouse import Warehouse

# Listed in operator argument order. Loading a step's sources together is faster than loading them sequentially.
MATCH_SOURCES = ("parts_master", "vehicles", "fitment_rules")
POTENTIAL_SOURCES = (*MATCH_SOURCES, "fleet", "replacement_rates")
ACTUAL_SOURCES = ("warranty_claims", "commercial_sales")

SKETCH_TABLE = "gold_eligible_vehicle_sketches"


def get_rules_for_year(sources: Sources, year: int) -> DataFrame:
    """Return the rules active at year end."""
    return matching.get_active_rules(
        *sources.tables("parts_master", "fitment_rules"), year_end(year)
    )


def resolve_matches_for_year(
    sources: Sources, year: int, broadcast_rules: bool = False
) -> DataFrame:
    return matching.resolve_applicability(
        *sources.tables(*MATCH_SOURCES), year_end(year), broadcast_rules
    )


def resolve_fitments_for_year(sources: Sources, year: int) -> DataFrame:
    return matching.resolve_fitments(*sources.tables(*MATCH_SOURCES), year_end(year))


def get_eligible_fleet_for_year(
    sources: Sources, year: int, facts: DataFrame | None = None
) -> DataFrame:
    return market.match_fleet(
        get_rules_for_year(sources, year), sources.vehicles, sources.fleet, year, facts
    )


def compute_potential_for_year(sources: Sources, year: int) -> DataFrame:
    *_, rates = sources.tables(*POTENTIAL_SOURCES)
    return market.market_potential(get_eligible_fleet_for_year(sources, year), rates)


def compute_metrics_for_year(sources: Sources, year: int) -> DataFrame:
    *_, claims, sales = sources.tables(*POTENTIAL_SOURCES, *ACTUAL_SOURCES)
    return market.attach_actuals(
        compute_potential_for_year(sources, year), claims, sales, year
    )


def get_in_operation_matches(
    sources: Sources, year: int, vehicle_columns: tuple[str, ...] = ("vin",)
) -> DataFrame:
    """Return market, part and ``vehicle_columns`` for the year's eligible vehicles, without deduplication or ages."""
    vehicles_in_operation = market.vehicles_in_fleet(
        sources.vehicles, sources.fleet, year
    )
    return matching.match(
        get_rules_for_year(sources, year),
        vehicles_in_operation,
        ["part_number"],
        vehicle_columns,
    )


def publish_vehicle_sketches(
    sources: Sources, warehouse: Warehouse, year: int
) -> DataFrame:
    """Publish sketches of eligible VINs per market and part, for approximate distinct counts in any rollup."""
    return warehouse.overwrite(
        SKETCH_TABLE,
        sketches.build_vehicle_sketches(get_in_operation_matches(sources, year)),
    )
