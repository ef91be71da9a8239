"""DuckDB SQL for the expected final result of each streaming job."""

from partsflow.queries.fitment_sql import MATCH_KEY, matches
from partsflow.queries.forecast_sql import monthly_demand
from partsflow.queries.market_sql import potential, sales, share
from partsflow.queries.upkeep_sql import UPSERT_CLAIM_LINES, latest_upserts

STREAM_APPLICABILITY = f"""
    WITH latest AS ({latest_upserts("vehicle_changes", ("vin",))})
    SELECT {MATCH_KEY}, last_change_id AS change_id
    FROM ({matches(vehicles="latest")}) JOIN (SELECT vin, last_change_id FROM latest) USING (vin)"""

STREAM_MONTHLY_DEMAND = monthly_demand("(SELECT DISTINCT * FROM commercial_sales)")

STREAM_MARKET_SHARE = f"""
    SELECT * EXCLUDE eligible_vehicle_count, {share("year_to_date_qty")} AS share_to_date_pct
    FROM (SELECT *, sum(month_qty) OVER (PARTITION BY market_code, part_number ORDER BY month_end) AS year_to_date_qty
          FROM (SELECT market_code, part_number, last_day(sale_date) AS month_end, sum(sold_qty) AS month_qty
                FROM ({sales()}) WHERE sold_qty IS NOT NULL GROUP BY ALL))
    JOIN ({potential()}) USING (market_code, part_number)"""

STREAM_CLAIM_TOTALS = f"""
    SELECT market_code, part_number, year(claim_date)::INT AS claim_year, count(*) AS claim_count,
           coalesce(sum(replacement_qty), 0) AS warranty_claim_qty
    FROM ({UPSERT_CLAIM_LINES})
    WHERE claim_status = 'APPROVED' AND market_code IS NOT NULL AND part_number IS NOT NULL AND claim_date IS NOT NULL
    GROUP BY ALL"""
