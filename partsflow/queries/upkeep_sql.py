"""DuckDB SQL equivalents of the table maintenance queries, each processing its input as a single batch."""

from partsflow.queries.fitment_sql import (
    MATCH_KEY,
    RESOLVE_APPLICABILITY,
    live_rules,
    matches,
    format_options,
)
from partsflow.queries.market_sql import eligible_pairs, potential

_RULE_KEY = ("rule_id", "rule_version", "fitment_position")


def latest_upserts(change_log: str, key_columns: tuple[str, ...]) -> str:
    return f"""SELECT * EXCLUDE (change_id, changed_at, change_type), change_id AS last_change_id
        FROM (FROM {change_log} QUALIFY row_number() OVER (PARTITION BY {", ".join(key_columns)}
                                                    ORDER BY changed_at DESC, change_id DESC) = 1)
        WHERE change_type <> 'DELETE'"""


def _merged(snapshot: str, change_log: str, key_columns: tuple[str, ...]) -> str:
    join_condition = " AND ".join(
        f"s.{column} IS NOT DISTINCT FROM c.{column}" for column in key_columns
    )
    return f"""(SELECT *, NULL::BIGINT AS last_change_id FROM {snapshot} s
                WHERE NOT EXISTS (FROM {change_log} c WHERE {join_condition})
                UNION ALL BY NAME {latest_upserts(change_log, key_columns)})"""


MERGED_RULES = _merged("fitment_rules", "rule_changes", _RULE_KEY)
MERGED_VEHICLES = _merged("vehicles", "vehicle_changes", ("vin",))

MERGE_RULE_CHANGES = f"""
    SELECT rule_id, rule_version, part_number, model_type, bm_type, br_type, market_code, fitment_position,
           {format_options("required_options")} AS option_codes, valid_from, valid_to, is_active, last_change_id
    FROM {MERGED_RULES}"""

MERGE_VEHICLE_CHANGES = f"""
    SELECT vin, market_code, model_type, bm_type, br_type, {format_options("installed_options")} AS option_codes,
           last_change_id
    FROM {MERGED_VEHICLES}"""

UPSERT_CLAIM_LINES = """
    SELECT *, count(*) OVER (PARTITION BY claim_id) AS version_count FROM (SELECT DISTINCT * FROM warranty_claims)
    QUALIFY row_number() OVER (PARTITION BY claim_id
        ORDER BY loaded_at DESC, claim_status DESC NULLS LAST, replacement_qty DESC NULLS LAST,
                 claim_date DESC NULLS LAST, vin DESC NULLS LAST, market_code DESC NULLS LAST,
                 part_number DESC NULLS LAST) = 1"""

RULE_AUDIT_HISTORY = """
    WITH entries AS (
             FROM rule_changes QUALIFY change_id = max(change_id) OVER (
                 PARTITION BY rule_id, rule_version, fitment_position, changed_at)),
         periods AS (
             SELECT *, lead(changed_at) OVER (PARTITION BY rule_id, rule_version, fitment_position
                                              ORDER BY changed_at) AS recorded_to
             FROM entries)
    SELECT change_id, rule_id, rule_version, fitment_position, part_number, is_active,
           row_number() OVER (PARTITION BY rule_id, rule_version, fitment_position
                              ORDER BY changed_at)::INT AS revision,
           changed_at AS recorded_from, recorded_to, recorded_to IS NULL AS is_current
    FROM periods WHERE change_type <> 'DELETE'"""

REFRESH_APPLICABILITY = f"""
    WITH earlier AS (SELECT {MATCH_KEY} FROM ({RESOLVE_APPLICABILITY})),
         later AS (SELECT {MATCH_KEY} FROM ({matches(live_rules(rules=MERGED_RULES), MERGED_VEHICLES)}))
    SELECT *, 'added' AS change_kind FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)"""

RULE_CHANGE_IMPACT = f"""
    WITH earlier AS (SELECT DISTINCT vin, market_code, part_number, true AS was FROM ({eligible_pairs()})),
         later AS (SELECT DISTINCT vin, market_code, part_number, true AS becomes FROM ({eligible_pairs(rules=MERGED_RULES)})),
         moved AS (
             SELECT market_code, part_number, count(was) AS vehicles_before, count(becomes) AS vehicles_after,
                    count(*) - count(was) AS vehicles_gained, count(*) - count(becomes) AS vehicles_lost
             FROM earlier FULL JOIN later USING (vin, market_code, part_number) GROUP BY ALL)
    SELECT moved.*, coalesce(b.total_market_potential_qty, 0) AS potential_before,
           coalesce(a.total_market_potential_qty, 0) AS potential_after
    FROM moved LEFT JOIN ({potential()}) b USING (market_code, part_number)
               LEFT JOIN ({potential(rules=MERGED_RULES)}) a USING (market_code, part_number)
    WHERE vehicles_gained + vehicles_lost > 0"""

INGEST_SALES_EXTRACTS = r"""
    WITH split AS (
             SELECT line_id, [nullif(trim(cell, ' '), '') FOR cell IN string_split(line_text, ';')] AS cells
             FROM extract_lines WHERE source_name = 'commercial_sales' AND trim(line_text, ' ') <> ''),
         judged AS (
             SELECT *, CASE WHEN len(cells) <> 5 THEN 'field_count'
                            WHEN cells[1] IS NULL THEN 'missing_id'
                            WHEN cells[4] IS NOT NULL AND (regexp_full_match(cells[4], '\d{4}-\d\d-\d\d')
                                AND year(TRY_CAST(cells[4] AS DATE)) > 0) IS NOT TRUE THEN 'bad_date'
                            WHEN NOT regexp_full_match(cells[5], '-?\d+(\.\d+)?') THEN 'bad_quantity'
                       END AS reject_reason
             FROM split WHERE cells[1] IS DISTINCT FROM 'sale_id')
    SELECT line_id, reject_reason, kept[1] AS sale_id, kept[2] AS market_code, kept[3] AS part_number,
           kept[4]::DATE AS sale_date, kept[5]::DOUBLE AS sold_qty
    FROM (SELECT *, CASE WHEN reject_reason IS NULL THEN cells END AS kept FROM judged)"""
