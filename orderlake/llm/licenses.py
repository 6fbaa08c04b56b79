"""Detect licences by the digest of their canonical text, using only built-in Spark functions.

Normalization ignores case, whitespace, punctuation, list numbers, copyright statements, the
holder's name and spelling variants, loosely following the SPDX matching guidelines. All other
words are significant, so a licence with a modified clause does not match the original.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import known_licenses
from orderlake.llm.side_tables import materialize_lookup_table

# Maps spellings and symbols that licences use interchangeably to their canonical form.
_CANONICAL_REPLACEMENTS = {
    "\r\n": "\n",
    "\r": "\n",
    "&": " and ",
    " a gpl": " the gpl",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Matches comment markers at the start of a line, followed by a list number or a copyright
# statement. The statement extends to the end of the line or to any licence terms on that line.
_LINE_PREFIX = (
    r"\n[^\p{L}\p{N}\n©(]*+(?:"
    r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)\h*+\d{4})[^\n]*?"
    r"(?=all rights reserved|(?:licensed|released|distributed) under|\n|\z)"
    r"|\(?(?:\d{1,2}|[a-h])[.)](?=\h))"
)
_NON_ALPHANUMERIC = r"[^a-z\n\p{L}\p{N}]++"
# Phrases that surround the copyright holder's name in short licences.
_HOLDER_DELIMITERS = (
    ("neitherthenameof", "northenamesof"),
    ("softwareisprovidedby", "asis"),
    ("innoeventshall", "beliable"),
)
_EMBEDDED_RIGHTS_RESERVED = r"allrightsreserved(?:(?!\z)|(?<!^allrightsreserved))"
_DIGEST_LENGTH = 64


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the `license` and `digest` of common standard licences and notices."""
    text_digests = license_digests(
        _create_literal_df(spark, known_licenses.iter_license_texts(), "text")
    )
    return text_digests.union(
        _create_literal_df(spark, known_licenses.LONG_LICENSES, "digest")
    )


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return `license` and `digest` for a folder of `<license>.txt` files, such as the SPDX list."""
    texts = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    license_name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return license_digests(
        texts.select(license_name.alias("license"), F.col("value").alias("text"))
    )


def license_digests(texts: DataFrame) -> DataFrame:
    """Return each `license` with the `digest` of its canonical `text`, skipping empty forms."""
    normalized = texts.select(
        "license", _canonical_text(_canonical_lines(F.col("text"))).alias("form")
    )
    return normalized.filter("form <> ''").select(
        "license", F.sha2("form", 256).alias("digest")
    )


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Match each document's `text` against `licenses`, which defaults to the built-in ones.

    Returns `doc_id`, the text's `canonical_sha256`, the `license` that matches the full text (or
    null), and `notices`, a sorted array of licences that match a full line or paragraph.

    Null and empty texts hash as the empty string and never match. Rows are deduplicated by id
    (including null) and digest. If licences share a digest, the name that sorts first is used.
    Text length is unlimited, other columns are ignored, and empty input returns no rows.
    """
    licenses = builtin_licenses(docs.sparkSession) if licenses is None else licenses
    lookup = licenses.groupBy("digest").agg(F.min("license").alias("license"))
    lookup = materialize_lookup_table(
        lookup, extra_bytes=_DIGEST_LENGTH + F.octet_length("license")
    )

    texts = docs.select("doc_id", _canonical_lines(F.col("text")).alias("lines"))
    texts = texts.withColumn(
        "canonical_sha256", F.sha2(_canonical_text(F.col("lines")), 256)
    )
    digests = F.array_prepend(_part_digests(F.col("lines")), F.col("canonical_sha256"))
    parts = texts.select("*", F.posexplode(digests).alias("part", "digest"))

    is_full_text = F.col("part") == 0
    license_name = F.col("license")
    matches = parts.join(lookup, "digest", "left").filter(
        is_full_text | license_name.isNotNull()
    )
    return matches.groupBy("doc_id", "canonical_sha256").agg(
        F.min(F.when(is_full_text, license_name)).alias("license"),
        F.sort_array(F.collect_set(F.when(~is_full_text, license_name))).alias(
            "notices"
        ),
    )


def _create_literal_df(
    spark: SparkSession, pairs: Iterable[tuple[str, str]], column: str
) -> DataFrame:
    """Build `license` and `column` rows from a literal, so executors need no Python workers."""
    rows_json = json.dumps([{"license": name, column: value} for name, value in pairs])
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<license string, {column} string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def _canonical_lines(text: Column) -> Column:
    """Normalize text to its significant letters and digits, preserving line breaks."""
    text = F.lower(F.concat_ws("\n", F.lit(""), text))
    for variant, canonical in _CANONICAL_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    text = F.regexp_replace(text, _LINE_PREFIX, "\n")
    return F.regexp_replace(text, _NON_ALPHANUMERIC, "")


def _canonical_text(lines: Column) -> Column:
    """Return the canonical text, dropping "all rights reserved" unless it is the only content."""
    joined = F.replace(lines, F.lit("\n"))
    joined = F.replace(joined, F.lit("copyrightowner"), F.lit("copyrightholder"))
    for prefix, suffix in _HOLDER_DELIMITERS:
        joined = F.regexp_replace(
            joined, f"{prefix}.{{1,80}}?{suffix}", prefix + suffix
        )
    return F.regexp_replace(joined, _EMBEDDED_RIGHTS_RESERVED, "")


def _part_digests(lines: Column) -> Column:
    """Return the digests of all non-empty lines, plus paragraphs if the text has more than one."""
    paragraphs = F.when(
        lines.contains("\n\n"), F.transform(F.split(lines, "\n\n"), _canonical_text)
    )
    parts = F.concat(F.split(lines, "\n"), paragraphs.otherwise(F.array()))
    return F.transform(F.array_remove(parts, ""), lambda part: F.sha2(part, 256))
