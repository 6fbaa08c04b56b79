"""Deduplicate boilerplate lines, such as menus and signatures, keeping each in one document.

A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are
compared by a 128-bit hash. Use `deduplicate_batch` with persistent `LineRuns` to process a corpus
incrementally, or `drop_common_lines` to process a full table.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.checkpoints import materialize_parquet, new_temp_path
from orderlake.llm.line_runs import FANOUT, LINE_HASH, LineRuns
from orderlake.llm.side_tables import materialize_lookup_table

MIN_KEY_LENGTH = 20


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = MIN_KEY_LENGTH,
    batches: int = FANOUT,
) -> DataFrame:
    """Remove common lines from `text`; add or replace `n_lines` (original count) and `n_dropped`.

    A line is common if its key has at least `min_length` code points and occurs in at least
    `min_documents` documents. It is kept only in the one with the largest `doc_id`. The result does
    not depend on `batches`, because all batches are indexed before any lines are removed.

    All rows and other columns are preserved, regardless of column name; empty input returns no
    rows. Text length is unlimited. Null or empty text counts as one empty line and is unchanged.
    Rows with the same id count as one document, and rows with a null id are not deduplicated.
    """
    spark = docs.sparkSession
    runs = LineRuns(spark, new_temp_path(spark, "line-runs"), min_documents)
    lines = materialize_parquet(line_hashes(docs, min_length))
    for batch_index, batch in enumerate(_split_by_id_desc(lines, batches)):
        runs.add(batch, str(batch_index))
    return _remove_lines(docs, lines, runs.common_lines())


def deduplicate_batch(
    docs: DataFrame, runs: LineRuns, batch_id: str, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Add new documents to `runs` and return them with common lines removed.

    The returned rows match what `drop_common_lines` would produce over all documents so far.
    Earlier batches are not reread, and replaying a `batch_id` does not double-count lines.
    """
    lines = materialize_parquet(line_hashes(docs, min_length))
    runs.add(lines, batch_id)
    common_lines = runs.common_lines().join(
        lines.select(LINE_HASH).distinct(), LINE_HASH
    )
    return _remove_lines(docs, lines, common_lines)


def line_hashes(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return `doc_id`, `text_hash`, `line_no` and `LINE_HASH` per line, skipping short keys."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    keys = F.transform(
        _split_lines(F.col("text")),
        lambda line: F.btrim(line, F.lit(string.whitespace)),
    )
    lines = texts.select(
        "doc_id", "text_hash", F.posexplode(keys).alias("line_no", "key")
    )
    lines = lines.filter(F.length("key") >= min_length).withColumn(
        "key", _ascii_lower(F.col("key"))
    )
    hash_columns = {name: F.xxhash64(F.lit(name), "key") for name in LINE_HASH}
    return lines.withColumns(hash_columns).drop("key")


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _ascii_lower(text: Column) -> Column:
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _split_by_id_desc(lines: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Yield similar-sized id ranges, highest first, so a line is first seen with its `keeper`."""
    doc_id = F.col("doc_id")
    quantiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds = (
        lines.agg(F.percentile_approx(doc_id, quantiles, 100)).first()[0] or []
    )
    for upper, lower in pairwise(
        [None, *sorted(set(upper_bounds[:-1]), reverse=True), None]
    ):
        batch = lines if upper is None else lines.filter(doc_id <= upper)
        yield batch if lower is None else batch.filter(doc_id > lower)


def _remove_lines(
    docs: DataFrame, lines: DataFrame, common_lines: DataFrame
) -> DataFrame:
    # This join is skewed when one line occurs in a large fraction of the documents. AQE cannot
    # split a run's fixed buckets to handle the skew, so materialize the common lines first.
    duplicates = lines.join(materialize_lookup_table(common_lines), LINE_HASH).filter(
        F.col("doc_id") != F.col("keeper")
    )
    removals = duplicates.groupBy("doc_id", "text_hash").agg(
        F.collect_set("line_no").alias("dropped")
    )
    removals = materialize_lookup_table(removals, extra_bytes=4 * F.size("dropped"))

    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    rows = rows.join(removals, ["doc_id", "text_hash"], "left")
    text = F.col("row.text")
    all_lines = F.col("lines")
    dropped = F.col("dropped")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(all_lines) - 1), dropped
    )
    deduped_text = F.concat_ws(
        "\n", F.transform(retained_indices, lambda line_no: all_lines[line_no])
    )
    columns = {
        name: F.col("row")[name] for name in docs.drop("n_lines", "n_dropped").columns
    } | {
        "text": F.when(dropped.isNull(), text).otherwise(deduped_text),
        "n_lines": F.size(all_lines).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped), F.lit(0)).cast("long"),
    }
    projection = [column.alias(name) for name, column in columns.items()]
    # Using a generator stops a downstream filter on `text` from re-splitting the text per line.
    return rows.withColumn("lines", F.explode(F.array(_split_lines(text)))).select(
        projection
    )
