"""Byte span removal, shared by the operators that deduplicate passages in documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsflow.llm.arrays import merge_intervals
from partsflow.llm.batches import flatten_lists, list_array, map_bounded_batches
from partsflow.llm.documents import DOCUMENT_KEY, document_key, select_keyed_texts

_SPAN_ARRAY_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge ``start``/``end`` spans into one row per document key, with sorted, disjoint spans in ``removed``."""
    bounds = spans.groupBy(*DOCUMENT_KEY).agg(
        F.expr("flatten(collect_set(array(start, end))) AS bounds")
    )
    return map_bounded_batches(
        bounds,
        _merge_spans_batch,
        f"doc long, variant long, removed {_SPAN_ARRAY_TYPE}",
        column="bounds",
    )


def _merge_spans_batch(rows: pa.RecordBatch) -> list:
    bounds, offsets = flatten_lists(rows["bounds"])
    # Pack the row index into the high bits so that spans from different documents never merge.
    bounds = np.repeat(np.arange(len(rows)), np.diff(offsets)) << 32 | bounds
    starts, ends = merge_intervals(bounds[::2], bounds[1::2])
    merged_spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    offsets = np.searchsorted(starts >> 32, np.arange(len(rows) + 1))
    return [*rows.select(DOCUMENT_KEY).columns, list_array(offsets, merged_spans)]


def byte_slices(text: Column, starts: Column, ends: Column) -> Column:
    """Return an array with the slice of ``text`` for each ``[start, end)`` range."""

    def extract_slices(full_text: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(full_text, start + 1, end - start),
        )

    # Every read of a binary column copies it, so read it once and bind it to a lambda variable.
    return F.transform(F.array(text), extract_slices)[0]


def _remaining_bytes(text: Column) -> Column:
    """Concatenate the bytes of ``text`` outside the ``removed`` spans."""
    starts = F.array_prepend(F.col("removed.end"), 0)
    ends = F.array_append(F.col("removed.start"), F.length(text))
    return F.array_join(byte_slices(text, starts, ends).cast("array<string>"), "").cast(
        "binary"
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each row of ``docs``."""
    joined = select_keyed_texts(docs).join(spans, DOCUMENT_KEY, "left")
    return (
        joined.selectExpr(
            "doc_id",
            "bigint(length(text)) AS n_bytes",
            "coalesce(removed, array()) AS removed",
            "text",
        )
        .withColumn("kept", _remaining_bytes(F.col("text")))
        .drop("text")
    )


def apply_span_removals(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the merged spans from ``docs``, keeping all columns and dropping rows that the removal leaves blank."""
    # Spans grow with the corpus, so force a sort-merge join over a broadcast. Small runs then use the same plan.
    joined = docs.select(*document_key(), F.struct("*").alias("row")).join(
        spans.hint("merge"), DOCUMENT_KEY, "left"
    )
    unchanged = F.isnull("removed")
    text = F.col("row.text").cast("string")
    cleaned = joined.withColumn(
        "text",
        F.when(unchanged, text).otherwise(
            _remaining_bytes(text.cast("binary")).cast("string")
        ),
    )
    cleaned = cleaned.filter(unchanged | F.col("text").rlike(r"\S"))
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
