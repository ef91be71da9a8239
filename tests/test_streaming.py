"""Tests for streaming queries with out-of-order input, restarts and failures around sink writes."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from partsflow import Sources
from partsflow.plans import sizing
from partsflow.queries import streams_sql
from partsflow.sources.incremental import KeyedTable
from partsflow.sources.inputs import stream_source
from partsflow.streaming.claims import stream_claim_totals
from partsflow.streaming.sales import stream_market_share, stream_monthly_demand
from partsflow.streaming.sink import STATE_STORE_CONF
from partsflow.streaming.vehicles import stream_applicability
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import YEAR_END, utc, write_tables

STREAMS = {
    "applicability": (
        "vehicle_changes",
        lambda stream_df, sources, warehouse: stream_applicability(
            stream_df, sizing.get_rules_for_year(sources, 2025), warehouse
        ),
        streams_sql.STREAM_APPLICABILITY,
    ),
    "demand": (
        "commercial_sales",
        lambda stream_df, sources, warehouse: stream_monthly_demand(
            stream_df, warehouse
        ),
        streams_sql.STREAM_MONTHLY_DEMAND,
    ),
    "share": (
        "commercial_sales",
        lambda stream_df, sources, warehouse: stream_market_share(
            stream_df, sizing.compute_potential_for_year(sources, 2025), warehouse, 2025
        ),
        streams_sql.STREAM_MARKET_SHARE,
    ),
    "claims": (
        "warranty_claims",
        lambda stream_df, sources, warehouse: stream_claim_totals(stream_df, warehouse),
        streams_sql.STREAM_CLAIM_TOTALS,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_output_is_exactly_once_across_restarts(
    spark, warehouse, messy, messy_folder, tmp_path, monkeypatch, name
):
    source_name, start_stream, expected_sql = STREAMS[name]
    rows = random.Random(7).sample(messy[source_name], len(messy[source_name]))
    sources = Sources.in_folder(spark, messy_folder)
    original_apply = KeyedTable.apply

    def run_stream():
        return start_stream(
            stream_source(spark, str(tmp_path), source_name), sources, warehouse
        ).result()

    def fail_before_write(table, batch_id, changes):
        raise InterruptedError

    def fail_after_second_batch_write(table, batch_id, changes):
        original_apply(table, batch_id, changes)
        if batch_id == 1:
            raise InterruptedError

    for chunk_index, failing_apply in enumerate(
        [fail_before_write, fail_after_second_batch_write]
    ):
        write_tables(tmp_path, {source_name: rows[chunk_index::3]})
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(KeyedTable, "apply", failing_apply)
            run_stream()
    write_tables(tmp_path, {source_name: rows[2::3]})
    assert_matches_sql(run_stream(), expected_sql, messy_folder)
    assert not any(spark.conf.get(conf_key, None) for conf_key in STATE_STORE_CONF)


def test_running_stream_processes_files_as_they_arrive(
    spark, warehouse, messy, tmp_path
):
    (tmp_path / "commercial_sales.parquet").mkdir()
    sales_df = stream_source(spark, str(tmp_path), "commercial_sales")
    stream = stream_monthly_demand(sales_df, warehouse, every="100 milliseconds")
    try:
        for chunk_index in range(2):
            write_tables(
                tmp_path,
                {"commercial_sales": messy["commercial_sales"][chunk_index::2]},
            )
            stream.query.processAllAvailable()
            assert_matches_sql(
                stream.table.current(), streams_sql.STREAM_MONTHLY_DEMAND, str(tmp_path)
            )
    finally:
        stream.query.stop()


def test_claim_totals_recover_after_nan_quantity_is_corrected(
    spark, warehouse, tmp_path
):
    def make_claim_line(claim_id: str, quantity: float, day: int) -> tuple:
        return (
            claim_id,
            "V1",
            "US",
            "P1",
            YEAR_END,
            "APPROVED",
            quantity,
            utc(2026, 1, day),
        )

    for batch_rows in (
        [make_claim_line("C1", float("nan"), 1), make_claim_line("C2", 2.0, 1)],
        [make_claim_line("C1", 1.0, 2)],
    ):
        claims_df = stream_source(
            spark,
            write_tables(tmp_path, {"warranty_claims": batch_rows}),
            "warranty_claims",
        )
        totals_df = stream_claim_totals(claims_df, warehouse).result()
    assert_same_rows(totals_df, [("US", "P1", 2025, 2, 3.0)])
