"""Run each corpus operator with its production settings over the full tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm import bpe, mixing, quality, search
from partsflow.llm.embedding_dedup import cluster_embeddings
from partsflow.llm.license_templates import PHRASES
from partsflow.llm.licenses import scan_licenses
from partsflow.llm.minhash import cluster_near_duplicates
from partsflow.llm.sentence_dedup import remove_repeated_sentences
from partsflow.llm.suffix_dedup import remove_repeated_bytes
from partsflow.llm.token_counts import count_tokens

CONTEXT_TOKENS = 2048
QUERY_SAMPLE_INTERVAL = 50
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids whose labels are held out of training to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.train_quality_model(read_table(spark, data_dir, "documents"), labels)


def mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a source mix 1.5 times the size of the corpus, with at most two copies of each document."""
    return mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MIX_BUDGET,
        max_copies=2,
    )


def _removal_counts() -> list[Column]:
    return [
        F.expr(
            "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
    ]


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. The ``base`` columns cover only the three literal phrases."""
    phrase_matches = F.filter(
        "matches", lambda match: match.label.isin([phrase.label for phrase in PHRASES])
    )
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", phrase_matches
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS long) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 hits for the full text of every 50th document, including self-matches."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.filter(F.col("doc_id") % QUERY_SAMPLE_INTERVAL == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search.search(search.build_index(docs), queries, k=10)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    tokenizer = bpe.tokenizer_file()
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode_documents(encoded, tokenizer).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 100+ bytes and return each document's removal counts and a digest of the remainder."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), window=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        *_removal_counts(),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and whether it meets the quality threshold."""
    scored = quality.score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster within its label, at a cosine similarity threshold of 0.93."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.93)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), bpe.tokenizer_file()
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_windows",
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sentence spans and return each document's remaining text and removal counts."""
    deduplicated = remove_repeated_sentences(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_bytes", *_removal_counts())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mixing.assign_copies(docs, mix_plan(docs)).withColumn(
        "taken", F.expr("size * copies")
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )
