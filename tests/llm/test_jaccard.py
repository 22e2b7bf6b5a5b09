"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from optledger.llm import jaccard
from optledger.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.compare import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    lowercase_ascii,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.samples import values


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(lowercase_ascii(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def all_links(shingle_sets: list[set], threshold_percent: int) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def expected_groups(rows: list[tuple], similarity: SimilarityConfig) -> Counter:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [shingles(row[1], similarity.shingle_words) for row in rows]
    roots = list(range(len(rows)))
    for edge in all_links(shingle_sets, similarity.percent):
        low, high = sorted(roots[i] for i in edge)
        roots = [low if root == high else root for root in roots]
    return Counter(
        (row[0], len(shingle_sets[i]), rows[roots[i]][0], roots[i] == i)
        for i, row in enumerate(rows)
    )


def generate_near_duplicates(count: int) -> list[tuple[int, str]]:
    """Generate texts by successive random edits, so many pairs are near any threshold and many match transitively."""
    rng = Random(count)
    texts = [generate_text(seed, 25 + 10 * seed).split() for seed in range(4)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = rng.choices(
            "uvwxyz", k=rng.randrange(3)
        )
        texts.append(words)
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_edge_case_groups_match_brute_force(odd):
    assert to_multiset(
        find_near_duplicate_groups(odd).drop("row_key")
    ) == expected_groups(EDGE_CASE_ROWS, SimilarityConfig())


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 85), SimilarityConfig(2, 90), SimilarityConfig(5, 30)],
    ids=str,
)
def test_no_false_negatives_near_threshold(spark, similarity):
    rows = generate_near_duplicates(250)
    groups_df = find_near_duplicate_groups(make_corpus(spark, rows), similarity)
    assert to_multiset(groups_df.drop("row_key")) == expected_groups(rows, similarity)


def test_groups_are_exact_without_pivot_pairs(spark, monkeypatch):
    pivot_pairs = jaccard._pivot_pairs
    monkeypatch.setattr(
        jaccard,
        "_pivot_pairs",
        lambda signatures: pivot_pairs(signatures).filter("false"),
    )
    rows = generate_near_duplicates(200)
    assert to_multiset(
        find_near_duplicate_groups(make_corpus(spark, rows)).drop("row_key")
    ) == expected_groups(rows, SimilarityConfig())


def test_join_returns_all_similar_pairs_of_distinct_texts_with_overlap(spark):
    rows = generate_near_duplicates(120)
    pairs_df, members_df = find_similar_pairs(make_corpus(spark, rows))
    text_ids = dict(members_df.collect())
    shingle_sets = [shingles(text, 5) for _, text in rows]
    similar_pairs = [
        (i, j) for i, j in all_links(shingle_sets, 80) if rows[i][1] != rows[j][1]
    ]
    expected = {
        (*sorted([text_ids[i], text_ids[j]]), len(shingle_sets[i] & shingle_sets[j]))
        for i, j in similar_pairs
    }
    assert values(pairs_df, "text_id", "other_text_id", "overlap") == sorted(expected)


def test_large_group_and_shared_passage_produce_few_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_links_among = jaccard._CorpusIndex.links_among

    def links_among_spy(self, candidates_df):
        candidate_counts.append(
            candidates_df.select("text_id", "other_text_id").distinct().count()
        )
        return original_links_among(self, candidates_df)

    monkeypatch.setattr(jaccard._CorpusIndex, "links_among", links_among_spy)
    words = generate_text(0, 120).split()
    passage = generate_text(1, 60)
    near_duplicates = [
        " ".join([*words[: i % 120], f"edit{i}", *words[i % 120 + 1 :]])
        for i in range(1000)
    ]
    rows = list(
        enumerate(
            [
                *near_duplicates,
                *(f"{generate_text(seed, 20)} {passage}" for seed in range(2, 2002)),
            ]
        )
    )
    groups_df = find_near_duplicate_groups(make_corpus(spark, rows))
    assert values(groups_df, "component_id") == [0] * 1000 + list(range(1000, 3000))
    assert sum(candidate_counts) < 5 * len(near_duplicates)


def test_keeps_one_document_per_group_with_inclusive_threshold(spark):
    rows = [
        (3, "a b c d"),
        (2, "A b c d e"),
        (2, "A b c d e"),
        (1, "a b c"),
        (4, None),
        (5, None),
    ]
    documents_df = with_conflicting_columns(make_corpus(spark, rows))
    deduped_df = drop_near_duplicates(
        documents_df, SimilarityConfig(shingle_words=1, percent=80)
    )
    assert deduped_df.columns == documents_df.columns and values(
        deduped_df, "doc_id"
    ) == [1, 2, 4, 5]


def test_empty_corpus_has_no_groups(nothing):
    assert find_near_duplicate_groups(nothing).count() == 0
