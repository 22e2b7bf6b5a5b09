"""Tests for sequence packing, training order permutation and sharding."""

import zlib
from collections import Counter

import numpy as np
import pytest

from optledger.llm.packing import pack_sequences
from optledger.llm.permutation import FeistelPermutation
from optledger.llm.shards import read_sequences, write_shards
from tests.compare import get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.samples import values

EOS_TOKEN_ID = 50256


@pytest.fixture(scope="module")
def packed(odd, vocabulary):
    return pack_sequences(
        odd, vocabulary, sequence_length=100, end_id=EOS_TOKEN_ID, id_bytes=2
    )


@pytest.fixture(scope="module")
def pieces(packed) -> list:
    return packed.pieces.orderBy("sequence_id", "offset").collect()


def test_sequences_are_full_and_contiguous(packed, pieces):
    position = 0
    for piece in pieces:
        assert divmod(position, 100) == (piece.sequence_id, piece.offset)
        assert (
            0 < piece.length <= 100 - piece.offset
            and len(piece.ids) == 2 * piece.length
        )
        position += piece.length
    assert (position, pieces[-1].sequence_id + 1) == (
        packed.n_tokens,
        packed.n_sequences,
    )


def test_pieces_reassemble_into_document_token_ids(pieces, ids_of):
    documents = []
    for piece in pieces:
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(documents[-1][2])
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u2").tolist())
    expected = Counter(
        (doc_id, len(ids := (*ids_of(text), EOS_TOKEN_ID)), ids)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert (
        Counter((doc_id, n_tokens, tuple(ids)) for doc_id, n_tokens, ids in documents)
        == expected
    )


def test_packing_does_not_shuffle_token_ids(packed):
    assert "Exchange hashpartitioning" not in get_physical_plan(packed.pieces)


def test_document_ending_on_sequence_boundary_produces_no_empty_piece(
    spark, vocabulary
):
    aligned = pack_sequences(
        make_corpus(spark, [(1, "a b c"), (2, "a b c")]),
        vocabulary,
        sequence_length=4,
        end_id=0,
    )
    assert values(aligned.pieces, "sequence_id", "offset", "length") == [
        (0, 0, 4),
        (1, 0, 4),
    ]


def test_rejects_token_ids_that_overflow_id_bytes(nothing, vocabulary):
    with pytest.raises(ValueError, match="2 bytes"):
        pack_sequences(
            nothing, vocabulary, sequence_length=8, end_id=70_000, id_bytes=2
        )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(FeistelPermutation(size, "key")(np.arange(size))) == list(range(size))


def test_permutation_is_uncorrelated_and_deterministic_per_key():
    indices = np.arange(10_000)
    first, second = (FeistelPermutation(10_000, key)(indices) for key in ("one", "two"))
    assert (FeistelPermutation(10_000, "one")(indices[::7]) == first[::7]).all()
    for left, right in [(indices, first), (first, second), (first[1:], first[:-1])]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.04
    assert 0 <= FeistelPermutation(10**15, "one")(np.array([10**15 - 1]))[0] < 10**15


def test_shards_store_every_sequence_at_its_permuted_slot(packed, pieces, tmp_path):
    path = tmp_path / "a folder"
    index = (
        write_shards(packed, str(path), "key", sequences_per_shard=64)
        .orderBy("slot")
        .collect()
    )
    token_stream = b"".join(piece.ids for piece in pieces) + EOS_TOKEN_ID.to_bytes(
        2, "little"
    ) * (-packed.n_tokens % 100)
    records = [sequence.tobytes() for sequence in read_sequences(str(path))]

    slots = FeistelPermutation(packed.n_sequences, "key")(
        np.array([entry.sequence_id for entry in index])
    )
    assert (
        [entry.slot for entry in index] == slots.tolist() == list(range(len(records)))
    )
    assert sum(entry.n_tokens for entry in index) == packed.n_tokens
    for entry, record in zip(index, records):
        assert (
            record == token_stream[200 * entry.sequence_id :][:200]
            and zlib.crc32(record) == entry.crc32
        )
        assert (path / f"shard-{entry.shard:06d}.bin").read_bytes()[
            entry.byte_offset :
        ][:200] == record
    boundaries = Counter(
        (entry.sequence_id, *pair)
        for entry in index
        for pair in zip(entry.doc_ids, entry.doc_offsets)
    )
    assert boundaries == Counter(
        (piece.sequence_id, piece.doc_id, piece.offset) for piece in pieces
    )

    for slot in (63, 64, 70, len(records), len(records) + 99):
        assert [
            sequence.tobytes() for sequence in read_sequences(str(path), slot)
        ] == records[slot:]
    with pytest.raises(FileExistsError):
        write_shards(packed, str(path), "another key")


def test_empty_corpus_writes_no_shards(nothing, vocabulary, tmp_path):
    packed = pack_sequences(nothing, vocabulary, sequence_length=8, end_id=EOS_TOKEN_ID)
    assert (
        packed.pieces.count() == write_shards(packed, str(tmp_path), "key").count() == 0
    )
    assert list(read_sequences(str(tmp_path))) == []
