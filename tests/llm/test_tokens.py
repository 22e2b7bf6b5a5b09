"""Tests for token counting, encoding and decoding, checked against the reference tokenizer libraries."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from optledger.llm import bpe
from optledger.llm.arrays import split_ranges_by_size
from optledger.llm.token_counts import count_tokens
from optledger.llm.vocabulary import (
    Encoder,
    Vocabulary,
    split_words,
    get_tokenizer_path,
)
from tests.compare import to_multiset, get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus

WHITE_SPACE = [chr(code) for code in range(0x3001) if chr(code).isspace()]
FRAGMENTS = st.sampled_from([*"  \na'1.éà…🙂", "The", "'s", "<|endoftext|>", "<|"])
TEXTS = st.lists(FRAGMENTS | st.sampled_from(WHITE_SPACE), max_size=12).map("".join)


def test_ranges_respect_size_limit_except_for_single_oversized_items():
    ranges = split_ranges_by_size(np.array([4, 4, 4, 30, 0, 0, 10]), budget=10)
    assert [(span.start, span.stop) for span in ranges] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
    ]


def test_per_word_encoding_matches_full_text_encoding(vocabulary, ids_of):
    encoder = Encoder(vocabulary)

    @given(st.lists(TEXTS | st.text(max_size=20), max_size=5))
    @settings(max_examples=500, deadline=None, database=None)
    def check_encoding(texts):
        array = pa.array(["before the slice", *texts], pa.string())[1:]
        assert ["".join(words) for words in split_words(array).to_pylist()] == texts
        assert encoder.encode_texts(array).to_pylist() == [
            ids_of(text) for text in texts
        ]

    check_encoding()


def test_vocabulary_rejects_normalizing_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(spark, get_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_counts(odd, name):
    path = get_tokenizer_path(name)
    texts = [row[1] or "" for row in EDGE_CASE_ROWS]
    if name.endswith(".model"):
        encodings = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encodings = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    expected = Counter(
        (row[0], len(text.encode()), len(tokens))
        for row, text, tokens in zip(EDGE_CASE_ROWS, texts, encodings)
    )
    assert (
        to_multiset(count_tokens(odd, path, batch_bytes=500, piece_chars=3)) == expected
    )


def test_count_tokens_avoids_shuffle_and_handles_empty_corpus(nothing):
    counts_df = count_tokens(nothing, get_tokenizer_path("word_bpe_49k.json"))
    assert "Exchange" not in get_physical_plan(counts_df) and counts_df.count() == 0


@pytest.mark.parametrize(
    "max_frequent_words",
    [0, 40, 1 << 20],
    ids=["all shuffled", "mixed", "all broadcast"],
)
def test_round_trip_returns_reference_ids_and_original_text(
    odd, vocabulary, ids_of, max_frequent_words
):
    encoded_df = bpe.encode(
        odd, vocabulary, and_decode=True, max_frequent_words=max_frequent_words
    )
    actual = Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in encoded_df.collect()
    )
    assert actual == Counter(
        (doc_id, tuple(ids_of(text)), text or "") for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary, ids_of):
    words_df = bpe.build_word_table(
        make_corpus(spark, [(1, "so so so\nso"), (2, "so so"), (3, None)]), vocabulary
    )
    expected = [
        (word, count, ids_of(word))
        for word, count in [("\nso", 1), (" so", 3), ("so", 2)]
    ]
    assert sorted(map(tuple, words_df.collect())) == expected


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    rng = np.random.default_rng(0)
    id_lists = [
        [],
        [50256, 60_000, 13],
        *(rng.integers(0, high, 200).tolist() for high in [256] * 10 + [50257] * 10),
    ]
    id_lists_with_nulls = [*id_lists, None, [None, 13, -1]]
    ids_df = spark.createDataFrame(
        [(ids, "old") for ids in id_lists_with_nulls], "ids array<int>, text string"
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.text for row in bpe.decode(ids_df, vocabulary).collect()] == [
        *expected,
        "",
        ".",
    ]


def test_empty_corpus_has_no_encodings(nothing, vocabulary):
    assert bpe.decode(bpe.encode(nothing, vocabulary), vocabulary).collect() == []
