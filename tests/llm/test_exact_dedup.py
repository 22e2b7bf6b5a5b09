"""Tests for block-based exact deduplication, checked against direct text comparison."""

from collections import Counter, defaultdict
from random import Random

from pyspark.sql.functions import col

from optledger.llm import exact_dedup
from optledger.llm.exact_dedup import find_duplicate_groups, drop_exact_duplicates
from tests.compare import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    lowercase_ascii,
    with_conflicting_columns,
)
from tests.samples import values


def expected_groups(rows: list[tuple]) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[lowercase_ascii(text)].append(doc_id)
    ranked_groups = [
        sorted(ids, key=lambda x: (x is not None, x), reverse=True)
        for ids in ids_by_text.values()
    ]
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked_groups
        for rank, doc_id in enumerate(ids)
    )


def test_groups_edge_case_rows_by_lowercased_text(odd):
    assert to_multiset(
        find_duplicate_groups(odd, block_bytes=1 << 15).drop("row_key")
    ) == expected_groups(EDGE_CASE_ROWS)


def test_groups_are_exact_with_bucket_collisions_and_skewed_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_BUCKETS", 3)
    monkeypatch.setattr(exact_dedup, "_CROWDING", 1)
    rng = Random(0)
    texts = ["".join(rng.choices("aAé", k=rng.randrange(9))) for _ in range(400)]
    rows = list(
        enumerate([*texts, *("a" * length for length in range(17)), *["aéa"] * 200])
    )
    assert to_multiset(
        find_duplicate_groups(make_corpus(spark, rows), block_bytes=2).drop("row_key")
    ) == expected_groups(rows)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "One"),
        (2, "one"),
        (3, "two", "de"),
        (3, "two", "en"),
        (3, "three"),
        (None, None),
        (None, ""),
    ]
    documents_df = with_conflicting_columns(make_corpus(spark, rows))
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert values(deduped_df, "doc_id", "n_chars", "lang") == [
        (2, 3, "en"),
        (3, 3, "de"),
        (3, 5, "en"),
        (None, 0, "en"),
    ]
    assert drop_exact_duplicates(documents_df, compared=col("text")).count() == 5


def test_empty_corpus_has_no_groups(nothing):
    assert find_duplicate_groups(nothing).count() == 0
