"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input column names and types. Texts are never truncated,
and an empty input produces an empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm import bpe, minhash, mixing, quality, queries, sentence_dedup
from partsflow.session import get_session
from partsflow.sources.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null and empty texts are dropped. Only the text is scored, so identical texts get the same result
    regardless of id. The score threshold is inclusive.
    """
    return quality.filter_by_quality(docs, queries.quality_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Among rows with the same id, one row with the maximum text value is kept. Rows with a null id are
    always kept, and null or blank texts are never treated as duplicates.
    """
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages after their first occurrence, and drop documents that become empty.

    ``n_chars`` is recomputed if present. Null and blank texts pass through unchanged.
    Null ids sort last, and rows with the same id are not deduplicated against each other.
    """
    deduped_df = sentence_dedup.deduplicate_sentences(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to reach each source's target share.

    Upsampled rows keep their id, and texts with no words are dropped. A null source or id is treated as
    a regular value. Identical rows are sampled the same number of times, at most twice each.
    """
    return mixing.resample_documents(docs, queries.mix_plan(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per row, including duplicates. Null text yields no tokens."""
    encoded_df = bpe.encode_documents(docs, bpe.tokenizer_file())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each as Parquet in the shared scratch directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return scratch.keep(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a training corpus."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder to save the token ids to as Parquet")
    options = parser.parse_args()
    run(get_session("corpus-pipeline"), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
