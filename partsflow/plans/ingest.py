"""Load raw extracts into typed bronze tables and quarantine the lines that fail to parse."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.session import run_concurrently
from partsflow.sources.extracts import (
    LINE_COLUMNS,
    parse_sales_lines,
    parse_vehicle_lines,
)
from partsflow.sources.incremental import BATCH_ID, PartitionedTable
from partsflow.sources.scratch import materialize
from partsflow.sources.warehouse import Warehouse

PARSERS = {"vehicle": parse_vehicle_lines, "sales": parse_sales_lines}


class IngestResult(NamedTuple):
    """Accepted and rejected rows from all batches loaded so far."""

    accepted: DataFrame
    rejected: DataFrame

    def outcomes(self) -> DataFrame:
        """Return one row per line, with either its typed fields or its ``reject_reason``."""
        rejected = self.rejected.select("line_id", "reject_reason")
        return rejected.unionByName(
            self.accepted.drop("file_name"), allowMissingColumns=True
        )


def load_extracts(
    lines: DataFrame, warehouse: Warehouse, extract_type: str
) -> IngestResult:
    """Append the ``vehicle`` or ``sales`` lines that are not already in the bronze or quarantine table.

    Previously ingested lines are skipped by ``line_id``, so reloading a file is idempotent, even
    after a failure between the two writes.
    """
    parse = PARSERS[extract_type]

    def split_by_validity(parsed: DataFrame) -> IngestResult:
        return IngestResult(
            parsed.filter("reject_reason IS NULL").drop("line_text", "reject_reason"),
            parsed.filter("reject_reason IS NOT NULL").select(
                *LINE_COLUMNS, "reject_reason"
            ),
        )

    schema_templates = split_by_validity(parse(lines))
    bronze = PartitionedTable(
        warehouse, f"bronze_{extract_type}_extracts", schema_templates.accepted.schema
    )
    quarantine = PartitionedTable(
        warehouse,
        f"quarantine_{extract_type}_extracts",
        schema_templates.rejected.schema,
    )
    batch_id = max(bronze.finished() + quarantine.finished(), default=0) + 1
    if batch_id > 1:
        lines = _drop_ingested_lines(
            lines,
            bronze.read().select("line_id").union(quarantine.read().select("line_id")),
        )
    batch = split_by_validity(materialize(parse(lines)))
    run_concurrently(
        warehouse.spark,
        lambda: bronze.add(batch_id, batch.accepted),
        lambda: quarantine.add(batch_id, batch.rejected),
    )
    return IngestResult(bronze.read().drop(BATCH_ID), quarantine.read().drop(BATCH_ID))


def _drop_ingested_lines(lines: DataFrame, ingested_ids: DataFrame) -> DataFrame:
    """Drop already ingested lines. Filtering on the incoming id range lets the scan skip most earlier batches' files."""
    min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    return lines.join(
        ingested_ids.filter(F.col("line_id").between(min_id, max_id)),
        "line_id",
        "left_anti",
    )
