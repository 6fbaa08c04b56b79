"""Build training batches from raw documents: filter, remove common lines, deduplicate and pack.

Every stage processes full texts of any length and returns an empty DataFrame for empty input. All
stages except the last preserve their input columns, regardless of column names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.checkpoints import materialize_parquet
from orderlake.llm.line_dedup import drop_common_lines
from orderlake.llm.near_duplicates import drop_near_duplicates
from orderlake.llm.packing import pack_documents
from orderlake.llm.quality import filter_by_quality
from orderlake.llm.queries import read_table
from orderlake.llm.vocabulary import read_vocabulary
from orderlake.session import ensure_local_checkpoint_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Each row is evaluated independently, and all columns are preserved.
    """
    return filter_by_quality(docs)


def cut_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and update `n_chars`.

    Each such line is kept in only one document. All rows and columns are preserved, and rows with
    a null text or id are unchanged.
    """
    ensure_local_checkpoint_dir(spark)
    cleaned = drop_common_lines(
        docs.select("doc_id", "text", F.struct("*").alias("document"))
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField("n_chars", length)
    document = F.when(F.col("n_dropped") > 0, document).otherwise(F.col("document"))
    return cleaned.select(document.alias("document")).select("document.*")


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group.

    Null and empty texts form a single group. Rows with a null id are kept.
    """
    ensure_local_checkpoint_dir(spark)
    return drop_near_duplicates(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document chunk into a batch. A null or empty text becomes a single end token."""
    ensure_local_checkpoint_dir(spark)
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", cut_common_lines),
    ("near_dedup", keep_one_of_each_copy),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each one to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs
