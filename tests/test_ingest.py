import json
from datetime import date

import pytest

from partsflow.plans import ingest
from partsflow.queries.upkeep import ingest_vehicle_extracts
from partsflow.sources.incremental import PartitionedTable
from tests.comparison import assert_same_rows, connect
from tests.tables import create_df, write_tables

# Synthetic valid and corrupt lines, mapped to the expected reject reason (None if valid).
VEHICLE_LINES = {
    '{"vin": "V1", "installed_options": ["B", null, "A", "B"], "remark": {"vin": 1}}': None,
    ' \t{"vin": " v\\u00e4\\"", "market_code": "", "bm_type": null, "installed_options": []}\r\n': None,
    '{"vin": "12", "model_type": "true", "installed_options": [null], "weight": 1e999}': None,
    '{"vin": "V2", "VIN": 5, "Market_Code": "NA"}': None,
    None: "malformed",
    "": "malformed",
    "  ": "malformed",
    "null": "malformed",
    '"text"': "malformed",
    '[{"vin": "V1"}]': "malformed",
    '{"vin": "V1"': "malformed",
    '{"vin": "V1': "malformed",
    '{"vin": "V1"} x': "malformed",
    '{"vin": "V1"}]': "malformed",
    '{"vin": "V1"},': "malformed",
    '{"vin": "V1"}, "x"': "malformed",
    '{"vin": "V1"}{"vin": "V2"}': "malformed",
    "{'vin': 'V1'}": "malformed",
    '{"vin": "V1",}': "malformed",
    '{"vin": "V1", "weight": NaN}': "malformed",
    '{"vin": "V\t1"}': "malformed",
    ' {"vin": "V1"}': "malformed",
    '{"vin": 1}': "bad_type",
    '{"br_type": true}': "bad_type",
    '{"vin": "V1", "bm_type": ["B"]}': "bad_type",
    '{"vin": "V1", "installed_options": "A"}': "bad_type",
    '{"vin": "V1", "installed_options": ["A", 1]}': "bad_type",
    '{"vin": "V1", "installed_options": [[]]}': "bad_type",
    '{"vin": "V1", "installed_options": {}}': "bad_type",
    "{}": "missing_vin",
    '{"vin": ""}': "missing_vin",
    '{"vin": null}': "missing_vin",
    '{"VIN": "V1"}': "missing_vin",
}


def parse_with_python(text: str | None) -> tuple:
    def make_rejected_row(reason: str) -> tuple:
        return (reason, *[None] * 6)

    try:
        record = json.loads(text or "", parse_constant=int)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return make_rejected_row("malformed")
    codes = [
        record.get(name)
        for name in ("vin", "market_code", "model_type", "bm_type", "br_type")
    ]
    options = record.get("installed_options")
    if not isinstance(options, list | None):
        return make_rejected_row("bad_type")
    if not all(isinstance(code, str | None) for code in codes + (options or [])):
        return make_rejected_row("bad_type")
    if not codes[0]:
        return make_rejected_row("missing_vin")
    return (
        None,
        *codes,
        (
            None
            if options is None
            else ",".join("<null>" if code is None else code for code in options)
        ),
    )


def test_vehicle_extract_edge_cases(spark, tmp_path):
    lines = [
        (line_id, "vehicles", "a.jsonl", text)
        for line_id, text in enumerate(VEHICLE_LINES)
    ]
    actual = sorted(
        ingest_vehicle_extracts(
            spark, write_tables(tmp_path, {"extract_lines": lines})
        ).collect()
    )
    assert [row.reject_reason for row in actual] == list(VEHICLE_LINES.values())
    assert_same_rows(
        actual,
        [
            (line_id, *parse_with_python(text))
            for line_id, text in enumerate(VEHICLE_LINES)
        ],
    )


def test_vehicle_extracts_match_strict_json_parser(spark, medium_folder):
    lines = connect(medium_folder).sql(
        "SELECT line_id, line_text FROM extract_lines WHERE source_name = 'vehicles'"
    )
    expected = [
        (line_id, *parse_with_python(text)) for line_id, text in lines.fetchall()
    ]
    assert_same_rows(ingest_vehicle_extracts(spark, medium_folder), expected)


def test_load_extracts_is_idempotent_after_partial_failure(
    spark, warehouse, monkeypatch
):
    texts = [
        "S1;NA;P1;2026-01-05;2",
        "S1;NA;P1;2026-01-05;2",
        "cut off",
        "S2;NA;P1;0000-01-01;1",
        "S3;;;;",
    ]
    lines = [
        (line_id, "commercial_sales", f"{line_id // 3}.csv", text)
        for line_id, text in enumerate(texts)
    ]
    original_add = PartitionedTable.add

    def fail_on_quarantine_write(table, load_id, df):
        if "quarantine" in table.name:
            raise InterruptedError
        original_add(table, load_id, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "add", fail_on_quarantine_write)
        ingest.load_extracts(
            create_df(spark, "extract_lines", lines[:3]), warehouse, "sales"
        )
    for batch in (lines[:3], lines, lines[3:]):
        result = ingest.load_extracts(
            create_df(spark, "extract_lines", batch), warehouse, "sales"
        )

    sale = ("S1", "NA", "P1", date(2026, 1, 5), 2.0)
    assert_same_rows(
        result.accepted,
        [(0, "0.csv", *sale), (1, "0.csv", *sale), (4, "1.csv", "S3", *[None] * 4)],
    )
    assert_same_rows(
        result.rejected,
        [(2, "0.csv", texts[2], "field_count"), (3, "1.csv", texts[3], "bad_date")],
    )
