"""Column expressions and projections shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that identifies a document even when ids are duplicated or null.
DOCUMENT_KEY = ["doc", "variant"]

_MAX_DOC_ID = 2**63 - 1


def document_id() -> Column:
    return F.col("doc_id").cast("long")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def document_key() -> list[Column]:
    """Return the key columns: ``doc`` (the id, with nulls sorting last) and ``variant`` (a hash of the text)."""
    return [
        F.coalesce(document_id(), F.lit(_MAX_DOC_ID)).alias("doc"),
        F.xxhash64(text_bytes()).alias("variant"),
    ]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the binary ``text``."""
    return docs.select(document_id(), text_bytes().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the document key and the binary ``text``."""
    return docs.select(document_id(), *document_key(), text_bytes().alias("text"))
