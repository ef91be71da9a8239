"""Market queries in plain DuckDB SQL."""

from partsflow.queries.fitment_sql import RESOLVE_APPLICABILITY, live_rules, matches

RATE_BAND_JOIN_CONDITION = """b.is_active AND b.part_number = p.part_number AND b.market_code = p.market_code
    AND p.vehicle_age_years BETWEEN b.age_min_years AND b.age_max_years"""

DEDUPLICATE_AGES = """QUALIFY row_number() OVER (PARTITION BY vin, part_number, market_code
                                        ORDER BY valid_from DESC, vehicle_age_years DESC NULLS LAST) = 1"""


def share(
    sales_col: str = "commercial_sales_qty",
    potential_col: str = "total_market_potential_qty",
) -> str:
    return f"CASE WHEN {potential_col} > 0 THEN 100 * {sales_col} / {potential_col} END"


def fleet_in_year(year: int = 2025) -> str:
    return f"""SELECT * FROM fleet WHERE is_active AND year(valid_from) <= {year}
                                     AND (valid_to IS NULL OR year(valid_to) >= {year})"""


def eligible_pairs(year: int = 2025, rules: str = "fitment_rules") -> str:
    return f"""SELECT * FROM (SELECT DISTINCT vin, part_number, market_code
                              FROM ({matches(live_rules(f"{year}-12-31", rules))}))
               JOIN ({fleet_in_year(year)}) USING (vin, market_code)"""


def potential(year: int = 2025, rules: str = "fitment_rules") -> str:
    return f"""SELECT p.market_code, p.part_number, count(DISTINCT vin) AS eligible_vehicle_count,
                      coalesce(sum(annual_replacement_rate), 0) AS total_market_potential_qty
               FROM ({eligible_pairs(year, rules)}) p LEFT JOIN replacement_rates b ON {RATE_BAND_JOIN_CONDITION} GROUP BY ALL"""


def approved_claims(year: int = 2025) -> str:
    return f"SELECT * FROM warranty_claims WHERE year(claim_date) = {year} AND claim_status = 'APPROVED'"


def sales(year: int = 2025) -> str:
    return f"SELECT * FROM commercial_sales WHERE year(sale_date) = {year}"


def metrics(year: int = 2025, loaded: str = "true") -> str:
    return f"""
        SELECT market_code, part_number, {year} AS reporting_year, eligible_vehicle_count, total_market_potential_qty,
               coalesce(claimed, 0) AS warranty_claim_qty, commercial_sales_qty, {share()} AS captured_market_share_pct
        FROM ({potential(year)})
        LEFT JOIN (SELECT market_code, part_number, sum(replacement_qty) AS claimed
                   FROM ({approved_claims(year)}) WHERE {loaded} GROUP BY ALL) USING (market_code, part_number)
        LEFT JOIN (SELECT market_code, part_number, sum(sold_qty) AS commercial_sales_qty
                   FROM ({sales(year)}) WHERE {loaded} GROUP BY ALL) USING (market_code, part_number)"""


ELIGIBLE_PAIRS = eligible_pairs()

SINGLE_AGE_PAIRS = f"SELECT * FROM ({ELIGIBLE_PAIRS}) {DEDUPLICATE_AGES}"

MARKET_POTENTIAL_SHARE = metrics()

PUBLISH_LAYER_TABLES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, split_part('{table}', '_', 1) AS layer, count(*) AS row_count FROM {source}"
    for table, source in {
        "bronze_parts_master": "parts_master",
        "bronze_vehicles": "vehicles",
        "bronze_fleet": "fleet",
        "silver_fitment_rules": "fitment_rules",
        "silver_replacement_rates": "replacement_rates",
        "silver_claims": "warranty_claims",
        "silver_sales": "commercial_sales",
        "silver_parts_applicability": f"({RESOLVE_APPLICABILITY})",
        "gold_market_potential_share": f"({MARKET_POTENTIAL_SHARE})",
    }.items()
)

MARKET_METRICS_WITHOUT_SALES = f"""
    SELECT * REPLACE (NULL::DOUBLE AS commercial_sales_qty, NULL::DOUBLE AS captured_market_share_pct)
    FROM ({MARKET_POTENTIAL_SHARE})"""

MARKET_METRICS_STRICT = f"""
    WITH clean AS (
             FROM replacement_rates b
             WHERE 1 = (SELECT count(*) FROM replacement_rates o
                        WHERE o.is_active AND o.part_number = b.part_number AND o.market_code = b.market_code
                          AND o.age_min_years <= o.age_max_years
                          AND o.age_min_years <= b.age_max_years AND b.age_min_years <= o.age_max_years)),
         rated AS (
             SELECT p.market_code, p.part_number, count(*) AS eligible_vehicle_count,
                    count(*) - count(annual_replacement_rate) AS unrated_vehicle_count,
                    coalesce(sum(annual_replacement_rate), 0) AS total_market_potential_qty
             FROM ({SINGLE_AGE_PAIRS}) p LEFT JOIN clean b ON {RATE_BAND_JOIN_CONDITION} GROUP BY ALL)
    SELECT *, {share()} AS captured_market_share_pct
    FROM rated LEFT JOIN (SELECT market_code, part_number, sum(sold_qty) AS commercial_sales_qty
                          FROM ({sales()}) GROUP BY ALL) USING (market_code, part_number)"""

TOP_POTENTIAL = f"""
    SELECT *, row_number() OVER (ORDER BY round(total_market_potential_qty, 6) DESC, market_code, part_number)::INT
              AS potential_rank
    FROM ({MARKET_POTENTIAL_SHARE}) QUALIFY potential_rank <= 50"""

UNCAPTURED_TOP_PARTS = f"""
    SELECT market_code, part_number,
           row_number() OVER (PARTITION BY market_code ORDER BY uncaptured_qty DESC, part_number)::INT AS gap_rank,
           total_market_potential_qty, commercial_sales_qty, uncaptured_qty
    FROM (SELECT *, round(total_market_potential_qty - coalesce(commercial_sales_qty, 0), 6) AS uncaptured_qty
          FROM ({MARKET_POTENTIAL_SHARE}))
    WHERE uncaptured_qty > 0 QUALIFY gap_rank <= 10"""

MARKET_ROLLUP = f"""
    WITH facts AS (SELECT vin, market_code, part_number FROM ({ELIGIBLE_PAIRS}) UNION ALL BY NAME ({MARKET_POTENTIAL_SHARE}))
    SELECT *, {share()} AS captured_market_share_pct
    FROM (SELECT ['market', 'part', 'total'][grouping(market_code, part_number)] AS rollup_level,
                 market_code, part_number, count(DISTINCT vin) AS eligible_vehicle_count,
                 sum(total_market_potential_qty) AS total_market_potential_qty,
                 sum(warranty_claim_qty) AS warranty_claim_qty, sum(commercial_sales_qty) AS commercial_sales_qty
          FROM facts GROUP BY GROUPING SETS ((market_code), (part_number), ()) HAVING count(*) > 0)"""

RATED_FLEET_DETAIL = f"""
    SELECT p.*, count(b.part_number) AS band_count, sum(annual_replacement_rate) AS annual_rate,
           coalesce(sum(fleet_rows * annual_replacement_rate), 0) AS potential_qty
    FROM (SELECT vin, part_number, market_code, vehicle_age_years, count(*) AS fleet_rows FROM ({ELIGIBLE_PAIRS}) GROUP BY ALL) p
    LEFT JOIN replacement_rates b ON {RATE_BAND_JOIN_CONDITION} GROUP BY ALL"""

POTENTIAL_BY_MODEL = f"""
    WITH labels AS (
        FROM vehicles QUALIFY row_number() OVER (PARTITION BY vin, market_code
                                                 ORDER BY model_type NULLS LAST, br_type NULLS LAST) = 1)
    SELECT p.market_code, model_type, br_type, count(DISTINCT p.vin) AS eligible_vehicle_count,
           count(DISTINCT p.part_number) AS part_count, coalesce(sum(annual_replacement_rate), 0) AS potential_qty
    FROM ({ELIGIBLE_PAIRS}) p JOIN labels USING (vin, market_code) LEFT JOIN replacement_rates b ON {RATE_BAND_JOIN_CONDITION} GROUP BY ALL"""

POTENTIAL_OUTLOOK = f"""
    WITH aged AS (
        SELECT vin, part_number, market_code, outlook_year::INT AS outlook_year,
               vehicle_age_years + outlook_year - 2025 AS vehicle_age_years
        FROM (SELECT *, unnest(range(2026, 2031)) AS outlook_year
              FROM (FROM ({ELIGIBLE_PAIRS}) WHERE valid_to IS NULL OR valid_to >= DATE '2025-12-31' {DEDUPLICATE_AGES})))
    SELECT p.market_code, p.part_number, outlook_year, count(DISTINCT vin) AS eligible_vehicle_count,
           count(*) - count(b.part_number) AS uncovered_vehicle_count,
           coalesce(sum(annual_replacement_rate), 0) AS potential_qty
    FROM aged p LEFT JOIN replacement_rates b ON {RATE_BAND_JOIN_CONDITION} GROUP BY ALL"""

UNMATCHED_ACTUALS = f"""
    SELECT market_code, part_number,
           CASE WHEN market_code IS NULL OR part_number IS NULL THEN 'missing_key'
                WHEN part_number NOT IN (SELECT part_number FROM parts_master) THEN 'unknown_part'
                WHEN part_number NOT IN (SELECT part_number FROM parts_master WHERE is_active) THEN 'inactive_part'
                ELSE 'no_eligible_vehicle' END AS reason,
           count(sale_date) AS sale_rows, coalesce(sum(sold_qty), 0) AS sales_qty,
           count(claim_date) AS claim_rows, coalesce(sum(replacement_qty), 0) AS claim_qty
    FROM (({sales()}) UNION ALL BY NAME ({approved_claims()})) ANTI JOIN ({ELIGIBLE_PAIRS}) USING (market_code, part_number)
    GROUP BY market_code, part_number"""

FLEET_IN_OPERATION = """
    WITH months AS (
             SELECT last_day(month) AS month_end, month::DATE - 1 AS month_before
             FROM generate_series(DATE '2020-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) calendar(month)),
         states AS (
             SELECT market_code, month_end, vin,
                    bool_or(is_active AND month_end BETWEEN valid_from AND coalesce(valid_to, month_end)) IS TRUE
                        AS here,
                    bool_or(is_active AND month_before BETWEEN valid_from AND coalesce(valid_to, month_end)) IS TRUE
                        AS was_here
             FROM fleet, months WHERE market_code IS NOT NULL GROUP BY ALL)
    SELECT market_code, month_end, count(*) FILTER (here) AS vehicle_count,
           count(*) FILTER (here AND NOT was_here) AS entered_count,
           count(*) FILTER (was_here AND NOT here) AS left_count
    FROM states GROUP BY ALL"""

BACKFILL_MARKET_YEARS = f"""
    WITH years AS ({" UNION ALL ".join(f"({metrics(year)})" for year in range(2020, 2026))})
    SELECT y.*, prior.captured_market_share_pct AS prior_year_share_pct
    FROM years y LEFT JOIN years prior ON prior.market_code = y.market_code AND prior.part_number = y.part_number
                                      AND prior.reporting_year = y.reporting_year - 1"""

_LOADED_BEFORE_CLOSE = "loaded_at < TIMESTAMPTZ '2026-01-10 00:00:00+00'"

RESTATE_LATE_ACTUALS = f"""
    SELECT market_code, part_number, late_rows,
           closed.warranty_claim_qty AS closed_claim_qty, closed.commercial_sales_qty AS closed_sales_qty,
           closed.captured_market_share_pct AS closed_share_pct,
           restated.warranty_claim_qty AS restated_claim_qty, restated.commercial_sales_qty AS restated_sales_qty,
           restated.captured_market_share_pct AS restated_share_pct
    FROM (SELECT market_code, part_number, count(*) AS late_rows
          FROM (({sales()}) UNION ALL BY NAME ({approved_claims()})) WHERE NOT {_LOADED_BEFORE_CLOSE} GROUP BY ALL)
    JOIN ({metrics(loaded=_LOADED_BEFORE_CLOSE)}) closed USING (market_code, part_number)
    JOIN ({MARKET_POTENTIAL_SHARE}) restated USING (market_code, part_number)"""
