"""The part relation queries in plain DuckDB SQL."""

from partsflow.queries.fitment_sql import LIVE_RULES, RESOLVE_APPLICABILITY

RESOLVE_SUPERSESSIONS = """
    WITH RECURSIVE links AS (
             SELECT old_part_number, new_part_number FROM part_supersessions
             WHERE effective_date <= DATE '2025-12-31' AND new_part_number <> old_part_number
             QUALIFY row_number() OVER (PARTITION BY old_part_number
                                        ORDER BY effective_date DESC, new_part_number) = 1),
         walks AS (
             SELECT old_part_number AS part_number, new_part_number AS reached, [old_part_number] AS visited FROM links
             UNION ALL
             SELECT part_number, new_part_number, list_append(visited, reached)
             FROM walks JOIN links ON old_part_number = reached WHERE NOT list_contains(visited, reached))
    SELECT old_part_number AS part_number, reached AS current_part_number, len(visited)::INT AS hop_count,
           reached IS NULL AS has_cycle
    FROM links LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT old_part_number FROM links))
        ON part_number = old_part_number"""

SUPERSEDED_DEMAND = f"""
    SELECT coalesce(r.current_part_number, part_number) AS current_part_number, market_code,
           last_day(sale_date) AS month_end, sum(sold_qty) AS y_demand,
           coalesce(sum(sold_qty) FILTER (r.current_part_number IS NOT NULL), 0) AS inherited_qty,
           count(DISTINCT part_number) AS source_part_count
    FROM commercial_sales LEFT JOIN ({RESOLVE_SUPERSESSIONS}) r USING (part_number)
    WHERE part_number IS NOT NULL AND market_code IS NOT NULL AND sale_date IS NOT NULL AND sold_qty IS NOT NULL
    GROUP BY 1, 2, 3"""

SHARED_PART_GROUPS = f"""
    WITH RECURSIVE uses AS (SELECT DISTINCT part_number, br_type FROM ({LIVE_RULES}) WHERE br_type IS NOT NULL),
         links AS (SELECT DISTINCT a.br_type, b.br_type AS other FROM uses a JOIN uses b USING (part_number)),
         reachable AS (FROM links UNION SELECT r.br_type, l.other FROM reachable r JOIN links l ON l.br_type = r.other),
         grouped AS (SELECT br_type, min(other) AS group_id FROM reachable GROUP BY ALL)
    SELECT * FROM grouped
    JOIN (SELECT group_id, count(DISTINCT br_type) AS br_count, count(DISTINCT part_number) AS part_count
          FROM grouped JOIN uses USING (br_type) GROUP BY ALL) USING (group_id)"""

# The complete answer, of which the query may miss a small share.
ALL_SIMILAR_PARTS = f"""
    WITH fits AS (SELECT *, count(*) OVER (PARTITION BY part_number) AS vehicles
                  FROM (SELECT DISTINCT part_number, vin FROM ({RESOLVE_APPLICABILITY})))
    SELECT a.part_number AS part_a, b.part_number AS part_b, count(*) AS shared_vehicles,
           count(*) / (max(a.vehicles + b.vehicles) - count(*)) AS similarity
    FROM fits a JOIN fits b ON a.vin = b.vin AND a.part_number < b.part_number
    GROUP BY ALL HAVING similarity >= 0.8"""
