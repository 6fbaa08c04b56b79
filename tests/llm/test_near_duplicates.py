"""Near-duplicate classes against aligning all pairs."""

import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import (
    alignment,
    buckets,
    link_classes,
    order_minhash,
    queries,
    tiles,
)
from orderlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.compare import row_multiset, make_dataframe, rows
from tests.llm import corpus
from tests.llm.brute_force import classes_by_brute_force, edit_distance
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    generate_prose,
    generate_words,
)


def apply_random_edits(text: list[str], edits: int, rng: random.Random) -> list[str]:
    text = text.copy()
    for _ in range(edits):
        at = rng.randrange(len(text))
        text[at : at + rng.randrange(2)] = generate_words(
            rng.randrange(3), rng.random()
        )
    return text


@pytest.fixture(scope="module")
def borderline() -> list[str]:
    """Families that drift across the threshold, and texts that are mostly shared passages."""
    rng, texts = random.Random(0), []
    for family in range(4):
        members = [generate_words(110, family)]
        for _ in range(40):
            members.append(
                apply_random_edits(rng.choice(members), rng.randrange(1, 9), rng)
            )
        texts += members
    passages = [
        generate_words(length, "passage" * length) for length in (70, 15, 18, 22)
    ]
    for number in range(120):
        texts.append(
            [
                *passages[0],
                *rng.choice([[], *passages[1:]]),
                *generate_words(number % 40, -number),
            ]
        )
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(*[st.lists(st.integers(0, 2), max_size=30)] * 2)
def test_the_banded_alignment_is_exact(one, other):
    distance = edit_distance(one, other)
    pair = [np.array(each, np.uint64) for each in (one, other)]
    with patch.multiple(alignment, _FIRST_SLACK=1, _CELLS_AT_ONCE=40):
        assert alignment.within_edit_distance(*pair, distance)
        assert not alignment.within_edit_distance(*pair, distance - 1)


def test_signatures_notice_order_and_repeats_but_not_the_batch():
    blocks = [generate_prose(100, block) for block in range(8)]
    texts = [
        " ".join(blocks),
        "short",
        " ".join(blocks).upper(),
        " ".join(blocks[::-1]),
    ]
    shingles, offsets = order_minhash.shingle_hashes(
        [*texts, " ".join(blocks * 4)], words=5
    )
    labelled = order_minhash.occurrence_hashes(shingles, offsets)
    original, _, copy, reordered, repeated = order_minhash.signatures(
        labelled, offsets, 200, 3
    )
    assert (original == copy).all()
    assert (original == reordered).mean() < 0.1 and (original == repeated).mean() < 0.1


def test_sample_documents_get_the_classes_of_brute_force(spark, tables):
    folder = str(tables / "sf0.01")
    expected = classes_by_brute_force(
        corpus.read_rows(folder, "documents", "doc_id", "text")
    )
    assert row_multiset(queries.duplicate_classes(spark, folder)) == row_multiset(
        expected.items()
    )


def test_borderline_texts_get_the_classes_of_brute_force(spark, borderline):
    expected = classes_by_brute_force(list(enumerate(borderline)))
    assert 20 < len(set(expected.values())) < 200
    with patch.object(tiles, "BLOCK_WEIGHT", 1_000):
        assert (
            dict(rows(near_duplicate_classes(make_documents(spark, borderline))))
            == expected
        )


def test_no_link_depends_on_the_likely_pairs_or_on_a_small_graph(
    spark, borderline, as_if_large
):
    with (
        patch.object(buckets, "LIKELY_PARTNERS", 0),
        patch.object(link_classes, "LINKS_PER_TASK", 50),
    ):
        classes = dict(rows(near_duplicate_classes(make_documents(spark, borderline))))
    assert classes == classes_by_brute_force(list(enumerate(borderline)))


def test_crowded_buckets_cost_little_per_text(spark):
    rng = random.Random(1)
    original = generate_words(150, "original")
    passage = generate_prose(90, "passage")
    family = [" ".join(apply_random_edits(original, 2, rng)) for _ in range(1_000)]
    quoting = [f"{generate_prose(45, number)} {passage}" for number in range(1_000)]
    work = []
    likely_pairs = buckets.likely_pairs
    copies = tiles.Tiling.copies

    def counted_pairs(*arguments):
        pairs = likely_pairs(*arguments)
        work.append(pairs.count())
        return pairs

    def counted_copies(tiling):
        work.append(copies(tiling))
        return work[-1]

    docs = make_documents(spark, [*family, *[" ".join(original)] * 1_000, *quoting])
    with (
        patch.object(buckets, "likely_pairs", counted_pairs),
        patch.object(tiles.Tiling, "copies", counted_copies),
    ):
        sizes = row_multiset(near_duplicate_classes(docs).select("class_id"))
    assert sorted(sizes.values()) == [*[1] * 1_000, 2_000]
    assert sum(work) < 6_000


def test_odd_rows_have_defined_classes_and_one_row_of_each_stays(spark):
    long = generate_words(120_000, "long")
    halves = generate_prose(200, "first half"), generate_prose(200, "second half")
    expected = [
        (1, None, 1),
        (2, "", 1),
        (3, " \n", 1),
        (5, "Two  words", 4),
        (4, "two words", 4),
        (4, "two words", 4),
        (6, "two other words", 6),
        (None, "two words", None),
        (7, " ".join(long), 7),
        (8, " ".join(apply_random_edits(long, 300, random.Random(2))), 7),
        (8, "the same id with another text", 8),
        (9, " ".join(halves), 9),
        (10, " ".join(halves[::-1]), 10),
    ]
    docs = make_dataframe(spark, DOCUMENT_SCHEMA, [row[:2] for row in expected])
    docs = corpus.add_placeholder_columns(
        docs, "class_id text_hash row node label count kept"
    )
    assert row_multiset(near_duplicate_classes(docs)) == row_multiset(
        (row[0], row[2]) for row in expected
    )

    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    firsts = {
        (doc_id, text) for doc_id, text, class_id in expected if doc_id == class_id
    }
    assert row_multiset(kept.select("doc_id", "text")) == row_multiset(firsts)
