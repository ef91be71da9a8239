"""Fitment queries in plain DuckDB SQL, plus SQL fragments shared with the other query modules."""

MATCH_KEY = "vin, part_number, market_code, fitment_position, matched_rule_id, matched_rule_version"

LANE = """CASE WHEN r.bm_type IS NOT NULL AND r.br_type IS NOT NULL THEN 'exact'
               WHEN r.bm_type IS NOT NULL THEN 'bm_only'
               WHEN r.br_type IS NOT NULL THEN 'br_only' ELSE 'model_only' END"""

CODES_MATCH = """r.model_type = v.model_type
    AND (r.bm_type IS NULL OR r.bm_type = v.bm_type)
    AND (r.br_type IS NULL OR r.br_type = v.br_type)
    AND (r.market_code IS NULL OR r.market_code = v.market_code)"""


def encode_options(options: str) -> str:
    """Return SQL that deduplicates option codes and encodes them for null-safe comparison.

    DuckDB's list functions skip nulls, so nulls are encoded as '-' and all other codes are prefixed with '+'.
    """
    return f"list_distinct([coalesce('+' || code, '-') FOR code IN coalesce({options}, [])])"


def contains_options(installed: str, required: str) -> str:
    return f"list_has_all({encode_options(installed)}, {encode_options(required)})"


def format_options(options: str) -> str:
    joined_codes = (
        f"array_to_string([coalesce(code, '<null>') FOR code IN {options}], ',')"
    )
    return f"CASE WHEN {options} IS NOT NULL THEN coalesce({joined_codes}, '') END"


RULE_FITS = f"""r.model_type = v.model_type
    AND CASE WHEN {CODES_MATCH} THEN {contains_options("v.installed_options", "r.required_options")} END"""


def live_rules(
    as_of: str = "2025-12-31", rules: str = "fitment_rules", parts: str = "parts_master"
) -> str:
    return f"""SELECT * FROM {rules}
        WHERE is_active AND valid_from <= DATE '{as_of}' AND (valid_to IS NULL OR valid_to >= DATE '{as_of}')
          AND part_number IN (SELECT part_number FROM {parts} WHERE is_active)"""


LIVE_RULES = live_rules()


def matches(active_rules_sql: str = LIVE_RULES, vehicles: str = "vehicles") -> str:
    return f"""SELECT DISTINCT v.vin, r.part_number, v.market_code, r.fitment_position, true AS is_applicable,
               r.rule_id AS matched_rule_id, r.rule_version AS matched_rule_version
        FROM ({active_rules_sql}) r JOIN {vehicles} v ON {RULE_FITS}"""


def _spark_sort_key(options: str) -> str:
    """Return an array sort key that orders null elements first, matching Spark."""
    return f"[coalesce('b' || code, 'a') FOR code IN {options}] NULLS FIRST"


SAMPLE_PARTS = "(SELECT * FROM parts_master ORDER BY part_number NULLS FIRST, is_active NULLS FIRST LIMIT 400)"

SAMPLE_VEHICLES = f"""(SELECT * FROM vehicles
    ORDER BY vin NULLS FIRST, market_code NULLS FIRST, model_type NULLS FIRST, bm_type NULLS FIRST,
             br_type NULLS FIRST, {_spark_sort_key("installed_options")} LIMIT 5000)"""

RESOLVE_APPLICABILITY = matches()

EXHAUSTIVE_MATCHES = f"SELECT {MATCH_KEY} FROM ({matches(live_rules(parts=SAMPLE_PARTS), SAMPLE_VEHICLES)})"


def _candidate_reduction(parts: str, vehicles: str, matches_sql: str) -> str:
    return f"""
        WITH found AS ({matches_sql})
        SELECT *, CASE WHEN naive_candidate_pairs = 0 THEN 0.0::DOUBLE
                       ELSE 100 * (1 - unique_vehicle_part_match_count / naive_candidate_pairs) END
                  AS candidate_reduction_pct
        FROM (SELECT vehicle_count, active_part_count, vehicle_count * active_part_count AS naive_candidate_pairs,
                     (SELECT count(*) FROM found) AS match_count,
                     (SELECT count(*) FROM (SELECT DISTINCT vin, part_number, market_code FROM found))
                         AS unique_vehicle_part_match_count
              FROM (SELECT (SELECT count(*) FROM {vehicles}) AS vehicle_count,
                           (SELECT count(DISTINCT part_number) FROM {parts} WHERE is_active) AS active_part_count))"""


CANDIDATE_REDUCTION = _candidate_reduction(
    "parts_master", "vehicles", RESOLVE_APPLICABILITY
)

RECONCILE_MATCHERS = f"""
    SELECT vehicle_count, active_part_count, naive_candidate_pairs, unique_vehicle_part_match_count,
           match_count AS optimized_match_count, match_count AS baseline_match_count,
           0::BIGINT AS baseline_only_mismatch_count, 0::BIGINT AS optimized_only_mismatch_count,
           candidate_reduction_pct
    FROM ({_candidate_reduction(SAMPLE_PARTS, SAMPLE_VEHICLES, EXHAUSTIVE_MATCHES)})"""

RULE_LANE_PROFILE = f"""
    WITH live AS (SELECT *, {LANE} AS lane FROM ({LIVE_RULES}) r),
         found AS (SELECT DISTINCT lane, vin, part_number, v.market_code, fitment_position, rule_id, rule_version
                   FROM live r JOIN vehicles v ON {RULE_FITS})
    SELECT lane,
           (SELECT count(*) FROM live WHERE lane = lanes.lane) AS rule_rows,
           (SELECT count(DISTINCT part_number) FROM live WHERE lane = lanes.lane) AS part_count,
           (SELECT count(*) FROM found WHERE lane = lanes.lane) AS match_count,
           (SELECT count(DISTINCT vin) FROM found WHERE lane = lanes.lane) AS vehicle_count
    FROM (VALUES ('exact'), ('bm_only'), ('br_only'), ('model_only')) lanes(lane)"""

MOST_SPECIFIC_MATCH = f"""
    SELECT vin, part_number, v.market_code, fitment_position, {LANE} AS lane,
           rule_id AS matched_rule_id, rule_version AS matched_rule_version,
           count(DISTINCT (rule_id, rule_version)) OVER place AS candidate_count
    FROM ({LIVE_RULES}) r JOIN vehicles v ON {RULE_FITS}
    WINDOW place AS (PARTITION BY vin, part_number, v.market_code, fitment_position)
    QUALIFY row_number() OVER (place ORDER BY r.bm_type IS NULL, r.br_type IS NULL, valid_from DESC,
                                              rule_id, rule_version NULLS FIRST) = 1"""

APPLICABILITY_BETWEEN_DATES = f"""
    WITH earlier AS (SELECT {MATCH_KEY} FROM ({matches(live_rules("2024-12-31"))})),
         later AS (SELECT {MATCH_KEY} FROM ({RESOLVE_APPLICABILITY}))
""" + " UNION ALL ".join(
    f"""SELECT *, '{change_kind}' AS change_kind,
               NOT EXISTS (FROM {right} o WHERE o.vin = m.vin AND o.part_number = m.part_number
                                            AND o.market_code IS NOT DISTINCT FROM m.market_code) AS fit_changed
        FROM (FROM {left} EXCEPT FROM {right}) m"""
    for change_kind, left, right in (
        ("added", "later", "earlier"),
        ("removed", "earlier", "later"),
    )
)

DATED_FITS = f"""
    SELECT DISTINCT vin, part_number, v.market_code, valid_from, coalesce(valid_to, DATE 'infinity') AS valid_to
    FROM fitment_rules r JOIN vehicles v ON {RULE_FITS}
    WHERE is_active AND valid_from <= coalesce(valid_to, valid_from)
      AND part_number IN (SELECT part_number FROM parts_master WHERE is_active)"""

_SAME_FITMENT_KEY = "o.vin = f.vin AND o.part_number = f.part_number AND o.market_code IS NOT DISTINCT FROM f.market_code"

FITMENT_PERIODS = f"""
    WITH fits AS ({DATED_FITS}),
         starts AS (FROM fits f WHERE NOT EXISTS (
             FROM fits o WHERE {_SAME_FITMENT_KEY} AND f.valid_from - 1 BETWEEN o.valid_from AND o.valid_to)),
         ends AS (FROM fits f WHERE isinf(valid_to) OR NOT EXISTS (
             FROM fits o WHERE {_SAME_FITMENT_KEY} AND f.valid_to + 1 BETWEEN o.valid_from AND o.valid_to))
    SELECT f.vin, f.part_number, f.market_code, f.valid_from AS fit_from,
           nullif(min(o.valid_to), DATE 'infinity') AS fit_to
    FROM starts f JOIN ends o ON {_SAME_FITMENT_KEY} AND o.valid_to >= f.valid_from
    GROUP BY ALL"""

VEHICLE_PART_COVERAGE = f"""
    SELECT v.vin, v.market_code, count(DISTINCT part_number) AS part_count,
           count(DISTINCT fitment_position) AS position_count,
           coalesce(string_agg(DISTINCT part_number, ',' ORDER BY part_number), '') AS part_numbers
    FROM (SELECT DISTINCT vin, market_code FROM vehicles) v
    LEFT JOIN ({RESOLVE_APPLICABILITY}) m ON m.vin = v.vin AND m.market_code IS NOT DISTINCT FROM v.market_code
    GROUP BY ALL"""

VEHICLE_CONFIGURATIONS = f"""
    WITH built AS (
        SELECT *, coalesce(array_to_string(list_sort(
            [CASE WHEN tag = '-' THEN '<null>' ELSE tag[2:] END FOR tag IN {encode_options("installed_options")}]), ','), '')
            AS option_codes
        FROM vehicles)
    SELECT market_code, model_type, bm_type, br_type, option_codes,
           count(DISTINCT vin) AS vehicle_count, count(DISTINCT part_number) AS part_count
    FROM (FROM built UNION ALL BY NAME SELECT v.*, part_number FROM built v JOIN ({LIVE_RULES}) r ON {RULE_FITS})
    GROUP BY ALL"""

OPTION_NEAR_MISSES = f"""
    WITH pairs AS (
        SELECT vin, v.market_code, part_number,
               [tag FOR tag IN required IF NOT list_contains(installed, tag)] AS missing
        FROM (SELECT *, {encode_options("required_options")} AS required FROM ({LIVE_RULES})) r
        JOIN (SELECT *, {encode_options("installed_options")} AS installed FROM vehicles) v ON {CODES_MATCH})
    SELECT market_code, part_number, CASE WHEN missing[1] <> '-' THEN missing[1][2:] END AS missing_option,
           count(DISTINCT vin) AS vehicle_count
    FROM pairs f
    WHERE len(missing) = 1 AND NOT EXISTS (FROM pairs o WHERE {_SAME_FITMENT_KEY} AND len(o.missing) = 0)
    GROUP BY ALL"""

RULE_REACH = f"""
    WITH live AS ({LIVE_RULES}),
         progress AS (
             SELECT rule_id, rule_version, fitment_position, vin,
                    CASE WHEN v.vin IS NULL THEN 1
                         WHEN (r.bm_type IS NULL OR r.bm_type = v.bm_type) IS NOT TRUE THEN 2
                         WHEN (r.br_type IS NULL OR r.br_type = v.br_type) IS NOT TRUE THEN 3
                         WHEN (r.market_code IS NULL OR r.market_code = v.market_code) IS NOT TRUE THEN 4
                         WHEN NOT {contains_options("v.installed_options", "r.required_options")} THEN 5 ELSE 6 END AS step
             FROM live r LEFT JOIN vehicles v ON r.model_type = v.model_type)
    SELECT rule_id, rule_version, fitment_position, count(DISTINCT vin) FILTER (step = 6) AS vehicle_count,
           ['model_type', 'bm_type', 'br_type', 'market_code', 'required_options'][max(step)] AS blocked_by
    FROM progress GROUP BY ALL"""


def _subsumes(general_rule: str, specific_rule: str) -> str:
    conditions = [
        f"({general_rule}.{column} IS NULL OR {general_rule}.{column} IS NOT DISTINCT FROM {specific_rule}.{column})"
        for column in ("bm_type", "br_type", "market_code")
    ]
    return " AND ".join(
        [
            *conditions,
            contains_options(
                f"{specific_rule}.required_options", f"{general_rule}.required_options"
            ),
        ]
    )


REDUNDANT_RULES = f"""
    WITH live AS ({LIVE_RULES})
    SELECT a.rule_id, a.rule_version, a.fitment_position, a.part_number,
           min(b.rule_id) AS covered_by, count(DISTINCT b.rule_id) AS covering_rule_count
    FROM live a JOIN live b ON a.part_number = b.part_number AND a.model_type = b.model_type
                           AND a.fitment_position IS NOT DISTINCT FROM b.fitment_position
    WHERE a.rule_id <> b.rule_id AND {_subsumes("b", "a")}
      AND (b.rule_id < a.rule_id OR NOT ({_subsumes("a", "b")}))
    GROUP BY ALL"""

RULE_VERSION_CONFLICTS = """
    WITH dated AS (
        SELECT rule_id, fitment_position, rule_version, valid_from, coalesce(valid_to, DATE 'infinity') AS last_day
        FROM fitment_rules WHERE is_active AND valid_from <= last_day)
    SELECT a.rule_id, a.fitment_position, a.rule_version AS version_a, b.rule_version AS version_b,
           min(greatest(a.valid_from, b.valid_from)) AS overlap_from,
           nullif(max(least(a.last_day, b.last_day)), DATE 'infinity') AS overlap_to
    FROM dated a JOIN dated b ON a.rule_id = b.rule_id AND a.fitment_position IS NOT DISTINCT FROM b.fitment_position
    WHERE a.rule_version < b.rule_version AND a.valid_from <= b.last_day AND b.valid_from <= a.last_day
    GROUP BY ALL"""


def same(columns: str, left: str, right: str) -> str:
    """Return a null-safe equality condition on the space-separated ``columns`` of two tables."""
    return " AND ".join(
        f"{left}.{column} IS NOT DISTINCT FROM {right}.{column}"
        for column in columns.split()
    )


IS_EFFECTIVE = "(is_active AND DATE '2025-12-31' BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')) IS TRUE"

TRUSTED_DECISION_AUDIT = f"""
    WITH verdicts AS (SELECT DISTINCT * FROM trusted_decisions WHERE trusted_fits IS NOT NULL),
         fits AS (SELECT vin, part_number, market_code, min(matched_rule_id) AS rule_id
                  FROM ({RESOLVE_APPLICABILITY}) GROUP BY ALL),
         closest AS (
             SELECT vin, part_number, v.market_code, rule_id, {IS_EFFECTIVE} AS in_force,
                    {contains_options("installed_options", "required_options")} AS has_options
             FROM fitment_rules r JOIN vehicles v ON {CODES_MATCH}
             QUALIFY row_number() OVER (PARTITION BY vin, part_number, v.market_code
                                        ORDER BY has_options DESC, in_force DESC, rule_id) = 1)
    SELECT d.*,
           CASE WHEN NOT EXISTS (FROM vehicles v WHERE {same("vin market_code", "v", "d")}) THEN 'unknown_vehicle'
                WHEN (d.part_number IN (SELECT part_number FROM parts_master)) IS NOT TRUE THEN 'unknown_part'
                WHEN d.part_number NOT IN (SELECT part_number FROM parts_master WHERE is_active) THEN 'inactive_part'
                WHEN rule_id IS NULL THEN 'no_rule_for_vehicle'
                WHEN NOT has_options THEN 'missing_option' ELSE 'rule_not_in_force' END AS reason,
           rule_id
    FROM verdicts d LEFT JOIN closest c ON {same("vin part_number market_code", "c", "d")}
    WHERE trusted_fits AND NOT EXISTS (FROM fits f WHERE {same("vin part_number market_code", "f", "d")})
    UNION ALL
    SELECT f.* EXCLUDE rule_id, trusted_fits, IF(trusted_fits IS NULL, 'not_in_trusted', 'rule_fits'), rule_id
    FROM fits f LEFT JOIN verdicts d ON {same("vin part_number market_code", "f", "d")}
    WHERE trusted_fits IS NOT TRUE AND f.vin IN (SELECT vin FROM trusted_decisions)"""

PROPOSE_MISSING_RULES = f"""
    WITH fits AS ({RESOLVE_APPLICABILITY}),
         cases AS (
             SELECT vin, part_number, market_code, min(trusted_fits) AS confirmed FROM trusted_decisions
             WHERE part_number IN (SELECT part_number FROM parts_master WHERE is_active)
             GROUP BY ALL HAVING count(DISTINCT trusted_fits) = 1),
         configured AS (
             SELECT c.*, model_type, bm_type, br_type, list_distinct(coalesce(installed_options, [])) AS options,
                    confirmed AND NOT EXISTS (FROM fits f WHERE {same("vin part_number market_code", "f", "c")}) AS gap
             FROM cases c JOIN vehicles v ON {same("vin market_code", "v", "c")} WHERE model_type IS NOT NULL),
         proposals AS (
             SELECT part_number, model_type, bm_type, br_type,
                    list_sort(list_reduce(list(options), lambda a, b: list_intersect(a, b))) AS required
             FROM configured WHERE confirmed GROUP BY part_number, model_type, bm_type, br_type HAVING bool_or(gap))
    SELECT p.* EXCLUDE required, coalesce(array_to_string(required, ','), '') AS option_codes,
           count(DISTINCT [vin, market_code]) FILTER (confirmed) AS confirmed_count,
           count(DISTINCT [vin, market_code]) FILTER (gap) AS gap_count,
           count(DISTINCT [vin, market_code]) FILTER (NOT confirmed) AS refused_count
    FROM proposals p JOIN configured c USING (part_number, model_type)
    WHERE (p.bm_type IS NULL OR p.bm_type = c.bm_type) AND (p.br_type IS NULL OR p.br_type = c.br_type)
      AND list_has_all(options, required)
    GROUP BY ALL"""

FITMENT_EXCLUSIONS = f"""
    WITH withdrawn AS (
        SELECT vin, part_number, v.market_code, fitment_position, rule_id
        FROM (FROM exclusion_rules WHERE {IS_EFFECTIVE}) r JOIN vehicles v ON {RULE_FITS})
    SELECT m.vin, m.part_number, m.market_code, m.fitment_position, min(rule_id) IS NULL AS is_applicable,
           matched_rule_id, matched_rule_version, min(rule_id) AS excluded_by
    FROM ({RESOLVE_APPLICABILITY}) m
    LEFT JOIN withdrawn w ON {same("vin part_number market_code", "w", "m")}
                         AND (w.fitment_position IS NULL OR w.fitment_position = m.fitment_position)
    GROUP BY ALL"""
