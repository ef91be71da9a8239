"""DuckDB SQL equivalents of the warranty queries."""

from partsflow.queries.fitment_sql import DATED_FITS, RESOLVE_APPLICABILITY
from partsflow.queries.market_sql import (
    RATE_BAND_JOIN_CONDITION,
    SINGLE_AGE_PAIRS,
    approved_claims,
)
from partsflow.queries.upkeep_sql import UPSERT_CLAIM_LINES

CLAIM_ELIGIBILITY = f"""
    SELECT *, CASE
        WHEN vin IS NULL OR market_code IS NULL OR part_number IS NULL OR claim_date IS NULL THEN 'incomplete'
        WHEN vin NOT IN (SELECT vin FROM vehicles) THEN 'unknown_vehicle'
        WHEN part_number NOT IN (SELECT part_number FROM parts_master WHERE is_active) THEN 'no_active_part'
        WHEN NOT EXISTS (FROM fleet f WHERE f.is_active AND f.vin = c.vin AND f.market_code = c.market_code
                         AND c.claim_date BETWEEN f.valid_from AND coalesce(f.valid_to, DATE 'infinity'))
            THEN 'not_in_fleet'
        WHEN NOT EXISTS (FROM ({DATED_FITS}) f WHERE f.vin = c.vin AND f.market_code = c.market_code
                         AND f.part_number = c.part_number AND c.claim_date BETWEEN f.valid_from AND f.valid_to)
            THEN 'not_applicable'
        ELSE 'eligible' END AS verdict
    FROM (SELECT DISTINCT claim_id, vin, market_code, part_number, claim_date FROM warranty_claims) c"""

REPEAT_CLAIMS = f"""
    SELECT claim_id, vin, part_number, claim_date, lag(claim_id) OVER repairs AS previous_claim_id,
           (claim_date - lag(claim_date) OVER repairs)::INT AS days_since
    FROM ({UPSERT_CLAIM_LINES})
    WHERE claim_status = 'APPROVED' AND vin IS NOT NULL AND part_number IS NOT NULL AND claim_date IS NOT NULL
    WINDOW repairs AS (PARTITION BY vin, part_number ORDER BY claim_date, claim_id)
    QUALIFY days_since <= 90"""

CLAIMED_PAIRS = f"""
    SELECT * FROM ({SINGLE_AGE_PAIRS})
    LEFT JOIN (SELECT vin, part_number, market_code, sum(replacement_qty) AS claimed, count(DISTINCT claim_id) AS claims
               FROM ({approved_claims()}) GROUP BY ALL) USING (vin, part_number, market_code)"""

OBSERVED_REPLACEMENT_RATES = f"""
    SELECT b.part_number, b.market_code, age_min_years, age_max_years, count(*) AS vehicle_count,
           coalesce(sum(claimed), 0) AS claim_qty, coalesce(sum(claimed), 0) / count(*) AS observed_rate, assumed_rate
    FROM ({CLAIMED_PAIRS}) p
    JOIN (SELECT * EXCLUDE annual_replacement_rate, max(annual_replacement_rate) AS assumed_rate
          FROM replacement_rates GROUP BY ALL) b ON {RATE_BAND_JOIN_CONDITION}
    GROUP BY ALL"""

PART_SURVIVAL = f"""
    WITH service AS (
             SELECT vin, min(valid_from) AS began,
                    least(max(coalesce(valid_to, DATE 'infinity')), DATE '2025-12-31') AS ended
             FROM fleet WHERE is_active AND valid_from IS NOT NULL
             GROUP BY vin HAVING began BETWEEN DATE '2020-01-01' AND ended),
         subjects AS (
             SELECT *, (SELECT min(claim_date) FROM ({UPSERT_CLAIM_LINES}) c
                        WHERE claim_status = 'APPROVED' AND c.vin = f.vin AND c.part_number = f.part_number
                          AND claim_date BETWEEN began AND ended) AS failed_on
             FROM (SELECT DISTINCT vin, part_number FROM ({RESOLVE_APPLICABILITY})) f JOIN service USING (vin)),
         lifetimes AS (SELECT *, (coalesce(failed_on, ended) - began)::INT AS service_days FROM subjects),
         failures AS (
             SELECT part_number, service_days, count(*) AS failed_count FROM lifetimes
             WHERE failed_on IS NOT NULL GROUP BY ALL)
    SELECT *, product(1 - failed_count / at_risk_count) OVER (PARTITION BY part_number ORDER BY service_days) survival
    FROM (SELECT part_number, f.service_days, count(*) AS at_risk_count, failed_count
          FROM failures f JOIN lifetimes l USING (part_number) WHERE l.service_days >= f.service_days GROUP BY ALL)"""
