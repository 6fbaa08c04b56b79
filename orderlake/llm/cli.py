"""Prepare a text corpus step by step. Each command reads a Parquet table and writes a new folder.

Documents have `doc_id` and `text`, pages `page_id` and `html`, vectors `vec_id` and `embedding`.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.cli import session_parser, start_session
from orderlake.llm import bpe
from orderlake.llm.html_text import BlockRules, main_text
from orderlake.llm.licenses import read_licenses, scan_licenses
from orderlake.llm.line_dedup import deduplicate_batch, drop_common_lines
from orderlake.llm.line_runs import LineRuns
from orderlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from orderlake.llm.neighbours import FIT_ROWS, MultiIndex
from orderlake.llm.packing import Batching, pack_documents
from orderlake.llm.quality import filter_by_quality
from orderlake.llm.sharding import ShardMaps, shard_documents
from orderlake.llm.similarity import Similarity
from orderlake.llm.stop_words import STOP_WORDS
from orderlake.llm.token_counts import token_count
from orderlake.llm.vocabulary import read_vocabulary
from orderlake.sources import files

# A command returns the DataFrame to write, or None if it writes its own output.
_Command = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Fail early if the output path exists, so it is never overwritten."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = start_session(args)
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    if (result := args.run(spark.read.parquet(args.input), args)) is not None:
        result.write.parquet(args.output)


def extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Extract the main text of each HTML page into a document."""
    text = main_text(F.col("html"), BlockRules(stop_words=args.stop_words))
    return pages.withColumns({"doc_id": F.col("page_id"), "text": text}).drop(
        "page_id", "html"
    )


def keep_good(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return filter_by_quality(docs, stop_words=args.stop_words)


def cut_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping each in only one document."""
    if args.batch is None:
        return drop_common_lines(docs, args.min_documents)
    runs_dir, batch_id = args.batch
    return deduplicate_batch(
        docs, LineRuns(docs.sparkSession, runs_dir, args.min_documents), batch_id
    )


def dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document per cluster of exact and near-duplicates."""
    dedup_fn = near_duplicate_classes if args.classes else drop_near_duplicates
    return dedup_fn(docs, Similarity(threshold=args.threshold))


def licenses(docs: DataFrame, args: Namespace) -> DataFrame:
    """Report each document's full-text licence match and any notices it contains."""
    return scan_licenses(
        docs, read_licenses(docs.sparkSession, args.known) if args.known else None
    )


def count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Count the tokens in each document."""
    count = token_count(F.col("text"), read_vocabulary(args.tokenizer))
    return docs.select("doc_id", count.alias("n_tokens"))


def encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace each document's text with its token IDs."""
    ids = bpe.encode(F.col("text"), read_vocabulary(args.tokenizer))
    return docs.withColumn("ids", ids).drop("text")


def decode(encoded: DataFrame, args: Namespace) -> DataFrame:
    """Decode token IDs back into text."""
    text = bpe.decode(F.col("ids"), read_vocabulary(args.tokenizer))
    return encoded.withColumn("text", text).drop("ids")


def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Assign each document chunk a position in a padded batch."""
    config = Batching(args.max_length, args.token_budget, args.buckets)
    return pack_documents(docs, read_vocabulary(args.tokenizer), config)


def shard(docs: DataFrame, args: Namespace) -> None:
    """Write the documents to shards of roughly equal size in bytes."""
    shard_documents(
        docs, ShardMaps(docs.sparkSession, args.maps), args.shards, args.output
    )


def index(vectors: DataFrame, args: Namespace) -> None:
    """Build and save a vector index for nearest-neighbour search."""
    if (vector_index := MultiIndex.build(vectors, args.fit_rows)) is None:
        raise ValueError(f"{args.input} holds no usable vector.")
    vector_index.save(args.output)


def search(queries: DataFrame, args: Namespace) -> DataFrame:
    """Find each vector's nearest neighbours in a saved index."""
    return MultiIndex.load(queries.sparkSession, args.index).nearest(
        queries, args.k, args.recall
    )


def _build_parser() -> ArgumentParser:
    parser = session_parser("python -m orderlake.llm", __doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(handler: _Command) -> Callable[..., object]:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="folder that does not exist yet")
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    for add_option in map(add_command, (extract, keep_good)):
        add_option(
            "--stop-words",
            type=_words_in,
            default=STOP_WORDS,
            help="text file of your own",
        )

    add_option = add_command(cut_lines)
    add_option(
        "--min-documents", type=int, default=3, help="how many make a line common"
    )
    add_option(
        "--batch",
        nargs=2,
        metavar=("RUNS", "ID"),
        help="count earlier batches in folder RUNS",
    )

    add_option = add_command(dedup)
    add_option(
        "--threshold",
        type=float,
        default=Similarity.threshold,
        help="least edit similarity",
    )
    add_option(
        "--classes", action="store_true", help="list every document's class instead"
    )

    add_option = add_command(licenses)
    add_option(
        "--known",
        help="folder of LICENSE_NAME.txt files (default: the built-in licences)",
    )

    tokenizer_help = (
        "tokenizer JSON file (default: from the folder that TOKENIZER_DIR names)"
    )
    for add_option in map(add_command, (count_tokens, encode, decode)):
        add_option("--tokenizer", help=tokenizer_help)

    add_option = add_command(pack)
    add_option("--tokenizer", help=tokenizer_help)
    add_option(
        "--max-length",
        type=int,
        default=Batching.max_length,
        help="tokens in a sequence",
    )
    add_option(
        "--token-budget",
        type=int,
        default=Batching.token_budget,
        help="tokens in a batch",
    )
    add_option(
        "--buckets",
        type=int,
        default=Batching.buckets,
        help="most distinct padded lengths",
    )

    add_option = add_command(shard)
    add_option("--shards", type=int, required=True)
    add_option(
        "--maps",
        required=True,
        help="folder of slot maps; reusing it moves few documents",
    )

    add_option = add_command(index)
    add_option(
        "--fit-rows", type=int, default=FIT_ROWS, help="vectors to fit the centroids on"
    )

    add_option = add_command(search)
    add_option("--index", required=True, help="folder that the index command wrote")
    add_option("-k", type=int, default=20, help="neighbours per query")
    add_option(
        "--recall",
        type=float,
        default=0.95,
        help="share of the true neighbours to aim for",
    )
    return parser


def _words_in(path: str) -> frozenset[str]:
    return frozenset(Path(path).read_text(encoding="utf-8").lower().split())
