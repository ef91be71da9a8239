"""Streaming totals of approved warranty quantities, updated as claims are approved, corrected and cancelled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.measures import is_finite
from partsflow.operators.joins import null_safe_join
from partsflow.operators.warranty import (
    CLAIM_TOTAL_KEY,
    current_claims,
    aggregate_yearly_claims,
)
from partsflow.plans.upkeep import get_claims_table
from partsflow.sources.incremental import BATCH_ID, IS_DELETED, KeyedTable
from partsflow.sources.scratch import materialize
from partsflow.sources.warehouse import Warehouse
from partsflow.streaming.sink import LiveTable, start_streaming_sink

CLAIMS_TABLE = "live_claims"
TOTALS_TABLE = "live_claim_totals"


def stream_claim_totals(
    claim_lines_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> LiveTable:
    """Maintain totals per market, part and year from the latest version of each claim.

    A new version can move a claim to a different group. Each batch therefore subtracts its claims' previous
    contributions from the stored totals, adds their new contributions, and deletes totals with no claims left.
    """
    claims = get_claims_table(warehouse, CLAIMS_TABLE)
    totals = KeyedTable(
        warehouse,
        TOTALS_TABLE,
        aggregate_yearly_claims(claims.table.current()).schema,
        CLAIM_TOTAL_KEY,
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        versions_df = claims.absorb(batch_id, batch_df)
        before_df = aggregate_yearly_claims(
            current_claims(
                versions_df.filter(F.col(BATCH_ID) < batch_id).drop(BATCH_ID)
            )
        )
        after_df = aggregate_yearly_claims(claims.table.batch(batch_id))
        deltas_df = after_df.union(
            before_df.selectExpr(
                *CLAIM_TOTAL_KEY, "-claim_count", "-warranty_claim_qty"
            )
        )
        existing_df = null_safe_join(
            totals.current(),
            deltas_df.select(*CLAIM_TOTAL_KEY),
            CLAIM_TOTAL_KEY,
            "left_semi",
        )
        sums = [
            F.sum(column).alias(column)
            for column in ("claim_count", "warranty_claim_qty")
        ]
        updated_df = materialize(
            existing_df.union(deltas_df).groupBy(*CLAIM_TOTAL_KEY).agg(*sums)
        )
        # NaN and infinite quantities cannot be subtracted back out, so recompute those totals from scratch.
        needs_recompute = ~is_finite("warranty_claim_qty") & (F.col("claim_count") > 0)
        recompute_keys_df = updated_df.filter(needs_recompute).select(*CLAIM_TOTAL_KEY)
        if not recompute_keys_df.isEmpty():
            recomputed_df = null_safe_join(
                aggregate_yearly_claims(claims.table.current()),
                recompute_keys_df,
                CLAIM_TOTAL_KEY,
                "left_semi",
            )
            updated_df = updated_df.filter(~needs_recompute).union(recomputed_df)
        totals.apply(
            batch_id, updated_df.withColumn(IS_DELETED, F.col("claim_count") == 0)
        )

    return start_streaming_sink(claim_lines_df, totals, write_batch, every)
