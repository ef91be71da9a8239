"""DuckDB SQL equivalents of the data quality queries."""

from partsflow.queries.market_sql import RATE_BAND_JOIN_CONDITION, ELIGIBLE_PAIRS

_KEY_QUERIES = {
    "parts_master": "SELECT part_number FROM parts_master",
    "fitment_rules": "SELECT rule_id, rule_version, fitment_position FROM fitment_rules",
    "vehicles": "SELECT * FROM vehicles",
    "fleet": "SELECT vin, market_code, valid_from, valid_to FROM fleet",
    "replacement_rates": """SELECT part_number, market_code, age_min_years, age_max_years
                            FROM replacement_rates WHERE is_active""",
    "warranty_claims": "SELECT claim_id FROM warranty_claims",
    "commercial_sales": "SELECT sale_id FROM commercial_sales",
    "demand_history": "SELECT series_id, ds FROM demand_history",
}

_VIOLATION_QUERIES = [
    *[
        (table, "repeated_key", f"({keys}) EXCEPT ALL SELECT DISTINCT * FROM ({keys})")
        for table, keys in _KEY_QUERIES.items()
    ],
    (
        "fitment_rules",
        "missing_model_type",
        "FROM fitment_rules WHERE model_type IS NULL",
    ),
    (
        "fitment_rules",
        "inverted_interval",
        "FROM fitment_rules WHERE valid_to < valid_from",
    ),
    ("fleet", "inverted_interval", "FROM fleet WHERE valid_to < valid_from"),
    (
        "replacement_rates",
        "inverted_interval",
        "FROM replacement_rates WHERE age_max_years < age_min_years",
    ),
]

CONTRACT_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{check}' AS check_name, (SELECT count(*) FROM {table}) AS total_rows,
               (SELECT count(*) FROM ({query})) AS violating_rows"""
    for table, check, query in _VIOLATION_QUERIES
)

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS orphan_value, count(*) AS row_count
        FROM {table} ANTI JOIN {parent_table} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column, parent_table in (
        ("fitment_rules", "part_number", "parts_master"),
        ("replacement_rates", "part_number", "parts_master"),
        ("warranty_claims", "part_number", "parts_master"),
        ("commercial_sales", "part_number", "parts_master"),
        ("fleet", "vin", "vehicles"),
        ("warranty_claims", "vin", "vehicles"),
    )
)

OVERLAPPING_RATE_BANDS = """
    WITH bands AS (SELECT part_number, market_code, age_min_years, age_max_years FROM replacement_rates
                   WHERE is_active AND age_min_years <= age_max_years)
    SELECT a.*, count(*) - 1 AS overlap_count
    FROM (SELECT *, count(*) AS row_count FROM bands GROUP BY ALL) a
    JOIN bands b ON a.part_number = b.part_number AND a.market_code = b.market_code
                AND a.age_min_years <= b.age_max_years AND b.age_min_years <= a.age_max_years
    GROUP BY ALL HAVING count(*) > 1"""

UNCOVERED_AGES = f"""
    SELECT DISTINCT vin, part_number, market_code, vehicle_age_years,
           CASE WHEN vehicle_age_years IS NULL THEN 'null_age'
                WHEN EXISTS (FROM replacement_rates b WHERE b.is_active AND b.part_number = p.part_number
                                                        AND b.market_code = p.market_code) THEN 'outside_bands'
                ELSE 'no_rates' END AS reason
    FROM ({ELIGIBLE_PAIRS}) p WHERE NOT EXISTS (FROM replacement_rates b WHERE {RATE_BAND_JOIN_CONDITION})"""

FLEET_INTERVAL_CONFLICTS = """
    WITH stays AS (SELECT vin, market_code, valid_from, valid_to FROM fleet
                   WHERE is_active AND valid_from <= coalesce(valid_to, valid_from))
    SELECT a.*, count(*) FILTER (a.market_code IS NOT DISTINCT FROM b.market_code) - 1 AS same_market_rows,
           count(*) FILTER (a.market_code IS DISTINCT FROM b.market_code) AS other_market_rows
    FROM (SELECT DISTINCT * FROM stays) a
    JOIN stays b ON a.vin = b.vin AND a.valid_from <= coalesce(b.valid_to, DATE 'infinity')
                AND b.valid_from <= coalesce(a.valid_to, DATE 'infinity')
    GROUP BY ALL HAVING count(*) > 1"""

BM_BR_HIERARCHY = """
    SELECT *, count(*) OVER (PARTITION BY bm_type) AS br_count,
           row_number() OVER (PARTITION BY bm_type ORDER BY vehicle_count DESC, br_type) = 1 AS is_main
    FROM (SELECT bm_type, br_type, count(DISTINCT vin) AS vehicle_count FROM vehicles
          WHERE bm_type IS NOT NULL AND br_type IS NOT NULL GROUP BY ALL)"""
