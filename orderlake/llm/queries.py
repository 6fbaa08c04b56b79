"""Entry points for running each corpus operator on a folder of Parquet tables.

The tables are `documents` (doc_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id,
embedding). Queries that tokenize load the default vocabulary from TOKENIZER_DIR.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.checkpoints import new_temp_path
from orderlake.llm.bpe import round_trip
from orderlake.llm.html_text import main_text
from orderlake.llm.licenses import scan_licenses
from orderlake.llm.line_dedup import drop_common_lines
from orderlake.llm.near_duplicates import near_duplicate_classes
from orderlake.llm.neighbours import nearest_neighbours
from orderlake.llm.packing import pack_documents
from orderlake.llm.quality import BASE_THRESHOLDS, with_quality
from orderlake.llm.sharding import ShardMaps, shard_manifest
from orderlake.llm.token_counts import token_count
from orderlake.llm.vocabulary import read_vocabulary
from orderlake.session import ensure_local_checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`."""
    ensure_local_checkpoint_dir(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, labelling each cluster with its smallest id."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    round_trip_col = round_trip(F.col("text"), read_vocabulary()).alias("trip")
    tokenized = read_table(spark, folder, "documents").select("doc_id", round_trip_col)
    return tokenized.select(
        "doc_id",
        F.expr("octet_length(trip.packed_ids) DIV 4").alias("n_tokens"),
        F.sha2("trip.packed_ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Assign each document a `shard` and a contiguous `slot` within it, balancing shards by bytes.

    Assignment depends on sizes rather than the id alone, so `grown_shard` is left null.
    """
    docs = read_table(spark, folder, "documents")
    return shard_manifest(
        docs, ShardMaps(spark, new_temp_path(spark, "shard-maps")), shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def embedding_neighbours(
    spark: SparkSession, folder: str, query_stride: int = 20
) -> DataFrame:
    """Find the 20 nearest neighbours (excluding self) for ids divisible by `query_stride`."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_stride == 0)
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Identify documents that are licence texts, and the licence notices each document contains."""
    return scan_licenses(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document chunk to a training batch and a row within it."""
    return pack_documents(read_table(spark, folder, "documents"), read_vocabulary())


def kept_line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Drop common lines from each document; return line counts and the remaining text's digest."""
    cleaned = drop_common_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and its results for the base and full rule sets."""
    scored = with_quality(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    base_rules = F.lit([rule.name for rule in BASE_THRESHOLDS])
    return scored.select("doc_id", "quality.*").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        F.concat_ws(",", "broken_rules").alias("broken_rules"),
    )


def document_token_counts(
    spark: SparkSession, folder: str, max_tokens: int = 1024
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the `max_tokens` context limit."""
    counts = read_table(spark, folder, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), read_vocabulary()).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)
