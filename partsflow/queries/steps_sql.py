"""DuckDB SQL equivalents of the market job steps, except those that depend on Spark's hash function."""

from partsflow.queries import fitment_sql, market_sql
from partsflow.queries.fitment_sql import (
    LANE,
    LIVE_RULES,
    MATCH_KEY,
    RESOLVE_APPLICABILITY,
)

_RULE_COLUMNS = f"""rule_id, rule_version, part_number, model_type, bm_type, br_type, market_code, fitment_position,
    {fitment_sql.format_options("required_options")} AS option_codes, valid_from, valid_to, is_active"""


def _match_lane(tier: str) -> str:
    return fitment_sql.matches(f"FROM ({LIVE_RULES}) r WHERE {LANE} = '{tier}'")


ACTIVE_PARTS = "SELECT DISTINCT part_number FROM parts_master WHERE is_active"

RULES_IN_FORCE = f"""SELECT {_RULE_COLUMNS} FROM fitment_rules
    WHERE is_active AND DATE '2025-12-31' BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')"""

RULES_FOR_PARTS = f"SELECT {_RULE_COLUMNS} FROM ({LIVE_RULES})"

RULE_LANES = f"SELECT {_RULE_COLUMNS}, {LANE} AS lane FROM fitment_rules r"

MATCH_EXACT = _match_lane("exact")

MATCH_BM = _match_lane("bm_only")

MATCH_BR = _match_lane("br_only")

MATCH_MODEL = _match_lane("model_only")

UNION_MATCHES = RESOLVE_APPLICABILITY

APPLICABILITY_BROADCAST = RESOLVE_APPLICABILITY

MATCH_DIFFERENCES = f"""SELECT {MATCH_KEY}, change_kind = 'removed' AS in_left, change_kind = 'added' AS in_right
    FROM ({fitment_sql.APPLICABILITY_BETWEEN_DATES})"""

DISTINCT_FITMENTS = (
    f"SELECT DISTINCT vin, part_number, market_code FROM ({RESOLVE_APPLICABILITY})"
)

FLEET_IN_YEAR = market_sql.fleet_in_year()

ELIGIBLE_FLEET = f"""
    SELECT vin, part_number, market_code, p.vehicle_age_years, count(*) AS fleet_rows,
           p.vehicle_age_years IS NOT DISTINCT FROM latest.vehicle_age_years AS is_current
    FROM ({market_sql.ELIGIBLE_PAIRS}) p JOIN ({market_sql.SINGLE_AGE_PAIRS}) latest USING (vin, part_number, market_code)
    GROUP BY ALL"""

MARKET_POTENTIAL = market_sql.potential()

CLAIM_TOTALS = f"""SELECT market_code, part_number, sum(replacement_qty) AS warranty_claim_qty
    FROM ({market_sql.approved_claims()}) GROUP BY ALL"""

SALES_TOTALS = f"""SELECT market_code, part_number, sum(sold_qty) AS commercial_sales_qty
    FROM ({market_sql.sales()}) GROUP BY ALL"""

CALCULATE_MARKET_METRICS = market_sql.MARKET_POTENTIAL_SHARE

RATE_GRID = """
    SELECT part_number, markets.*, bands.*, true AS is_active
    FROM parts_master, (SELECT DISTINCT market_code FROM vehicles WHERE market_code IS NOT NULL) markets,
         (VALUES (0::BIGINT, 9::BIGINT, 0.035::DOUBLE), (10, 20, 0.075))
             bands(age_min_years, age_max_years, annual_replacement_rate)"""
