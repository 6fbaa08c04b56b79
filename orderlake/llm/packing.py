"""Pack documents into padded batches, using length buckets that minimize padding."""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.checkpoints import materialize_parquet
from orderlake.llm.bpe import encode
from orderlake.llm.numbering import with_position
from orderlake.llm.token_counts import token_count
from orderlake.llm.vocabulary import Vocabulary
from orderlake.operators.skew import join_null_safe

_TEXT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class Batching:
    """Limits on sequence length, tokens per batch (including padding) and number of buckets."""

    max_length: int = 2048
    token_budget: int = 65_536
    buckets: int = 16

    def __post_init__(self) -> None:
        if not (0 < self.max_length <= self.token_budget and self.buckets > 0):
            raise ValueError(
                "Packing needs a bucket, and a budget that fits the longest sequence."
            )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, config: Batching = Batching()
) -> DataFrame:
    """Pack documents as in `pack_lengths`, counting each `text` plus one end-of-text token.

    Null or empty text has length 1. The output includes `text_hash` for `padded_sequences`.
    """
    length = token_count(F.col("text"), vocabulary) + 1
    return _pack_rows(
        _with_text_hash(docs).select(*_TEXT_KEY, length.alias("n_tokens")), config
    )


def padded_sequences(
    docs: DataFrame, packed: DataFrame, vocabulary: Vocabulary, eos_id: int
) -> DataFrame:
    """Add `input_ids` to the output of `pack_documents`. `eos_id` is also the padding token."""
    ids = encode(F.col("text"), vocabulary).alias("ids")
    encoded = _with_text_hash(docs).distinct().select(*_TEXT_KEY, ids)
    chunk = F.slice(
        "ids", (F.col("first_token") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    padding = F.array_repeat(F.lit(eos_id), F.col("padded_length") - F.size(chunk))
    joined = join_null_safe(packed, encoded, _TEXT_KEY, "inner")
    return joined.select(*packed.columns, F.concat(chunk, padding).alias("input_ids"))


def pack_lengths(lengths: DataFrame, config: Batching = Batching()) -> DataFrame:
    """Assign (`doc_id`, `n_tokens`) rows to batches, covering every token exactly once.

    Documents longer than `max_length` are split into chunks. The result has one row per chunk:
    `doc_id`, `piece`, `first_token`, `n_tokens`, `bucket`, the bucket's `padded_length`,
    `batch_id` and `batch_row`. Indices are zero-based and contiguous, and only the last batch
    of a bucket can be partially filled.

    Every input row is packed, including null or duplicate ids. A null or negative length counts
    as 0 and yields a padding-only row. Other columns are ignored, and empty input returns no rows.
    Chunks within a bucket are assigned by a hash of their id, so ties never depend on input order.
    Only the length histogram, bounded by `max_length`, is collected to the driver.
    """
    return _pack_rows(lengths.select("doc_id", "n_tokens"), config)


def _pack_rows(lengths: DataFrame, config: Batching) -> DataFrame:
    """Pack rows by `n_tokens`, treating the remaining columns as the row key."""
    chunks = _pieces(materialize_parquet(lengths), config.max_length)
    histogram = dict(chunks.groupBy(F.greatest("n_tokens", F.lit(1))).count().collect())
    bucketed = chunks.select("*", F.inline(F.array(_assign_bucket(histogram, config))))
    numbered = with_position(bucketed, "bucket", config.buckets, chunks.columns)
    return numbered.select(
        *chunks.columns,
        "bucket",
        "padded_length",
        F.expr("first_batch + position DIV batch_rows").alias("batch_id"),
        (F.col("position") % F.col("batch_rows")).cast("int").alias("batch_row"),
    )


def optimal_boundaries(histogram: Mapping[int, int], num_buckets: int) -> list[int]:
    """Return up to `num_buckets` ascending bucket boundaries that minimize total padding.

    Uses dynamic programming: `cost[b, j]` is the minimum padded size of the sequences with the j
    shortest lengths in b buckets. The last bucket ends at length j and starts after an earlier one.
    """
    lengths = sorted(histogram)
    num_buckets = min(num_buckets, len(lengths))
    cum_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.float64
    )
    cost = np.full((num_buckets + 1, len(lengths) + 1), np.inf)
    cost[0, 0] = 0
    previous_end = np.zeros(cost.shape, np.int64)
    for end, length in enumerate(lengths, 1):
        candidates = cost[:-1, :end] + length * (cum_counts[end] - cum_counts[:end])
        cost[1:, end], previous_end[1:, end] = candidates.min(
            axis=1
        ), candidates.argmin(axis=1)

    boundaries, end = [], len(lengths)
    for bucket in range(num_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = previous_end[bucket, end]
    return boundaries[::-1]


def _with_text_hash(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text")
    )


def _pieces(lengths: DataFrame, max_length: int) -> DataFrame:
    total = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(total - 1, F.lit(0)), F.lit(max_length))
    length = F.least(total - F.col("first_token"), F.lit(max_length))
    start = F.posexplode(starts).alias("piece", "first_token")
    chunks = lengths.select(*lengths.drop("n_tokens").columns, start, "n_tokens")
    return chunks.withColumn("n_tokens", length)


def _assign_bucket(histogram: Mapping[int, int], config: Batching) -> Column:
    """Return a struct of each chunk's `bucket`, `padded_length`, `batch_rows` and `first_batch`."""
    boundaries = optimal_boundaries(histogram, config.buckets) or [config.max_length]
    bucket_sizes: Counter[int] = Counter()
    for length, count in histogram.items():
        bucket_sizes[bisect_left(boundaries, length)] += count

    cases, first_batch = [], 0
    for bucket, boundary in enumerate(boundaries):
        batch_rows = config.token_budget // boundary
        layout = F.struct(
            F.lit(bucket).alias("bucket"),
            F.lit(boundary).alias("padded_length"),
            F.lit(batch_rows).alias("batch_rows"),
            F.lit(first_batch).cast("long").alias("first_batch"),
        )
        cases.append(F.when(F.col("n_tokens") <= boundary, layout))
        first_batch += math.ceil(bucket_sizes[bucket] / batch_rows)
    return F.coalesce(*cases)
