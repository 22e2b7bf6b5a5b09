"""Byte-level BPE using a lookup table of the corpus's distinct words, so each word is encoded only once.

Word frequencies are heavily skewed, so the join back to the texts is split in two. Frequent words
are few enough to broadcast and are joined map-side, so hot keys are never shuffled. Rare words go
through a shuffle join, one row per occurrence, and are merged back into their documents by
position. The split only affects performance, never the token IDs.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    floor,
    lit,
    log2,
    octet_length,
    posexplode,
    sort_array,
    struct,
)

from optledger.llm.arrays import (
    split_ranges_by_size,
    split_batches_by_bytes,
    concatenate_list_groups,
    from_offsets_and_bytes,
    build_list_array,
    get_list_offsets,
    to_offsets_and_bytes,
)
from optledger.llm.documents import row_key, text_or_empty
from optledger.llm.stages import materialize, materialize_result
from optledger.llm.vocabulary import Encoder, Vocabulary, split_words

_COUNTING_BATCH_BYTES = 9 << 20
_TEXT_BATCH_BYTES = 3 << 20
_WORD_INDEX_BATCH_BYTES = 256 << 10
_IDS_PER_BATCH = 250_000
_MAX_FREQUENT_WORD_BYTES = 24
# Sentinel index for words that are not in the frequent-word table.
_RARE_WORD_INDEX = -1


class _BroadcastColumn:
    """A broadcast Arrow column, compressed because every executor and Python worker keeps a copy."""

    def __init__(self, spark: SparkSession, table: pa.Table, name: str):
        column = table.select([name]).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, column.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(column)
        self._packed = spark.sparkContext.broadcast(sink.getvalue().to_pybytes())

    def open(self) -> pa.Array:
        column = pa.ipc.open_stream(
            self._packed.value, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_all()[0]
        return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    and_decode: bool = False,
    max_frequent_words: int = 1 << 20,
) -> DataFrame:
    """Tokenize each row into `doc_id` and `ids`, matching the `tokenizers` library with no special tokens added.

    Null or empty text produces no token IDs. `and_decode` also decodes the IDs, as `decode` does,
    avoiding a second Python worker per core. At most `max_frequent_words` words of up to 24 bytes
    are broadcast, using no more than 128 bytes per word.
    """
    spark, texts = documents.sparkSession, documents.select(row_key(), text_or_empty())
    frequent_words = frequent_ids = None

    def encode_rare_occurrences() -> DataFrame:
        nonlocal frequent_words, frequent_ids
        frequent, rare = _split_by_frequency(
            materialize(build_word_table(texts, vocabulary)).rows, max_frequent_words
        )
        frequent_words, frequent_ids = (
            _BroadcastColumn(spark, frequent, name) for name in ("word", "ids")
        )
        return (
            _find_rare_word_occurrences(texts, frequent_words)
            .join(rare, "word")
            .drop("word")
        )

    sorted_by_position = sort_array(collect_set(struct("position", "ids")))
    rare_ids = (
        materialize_result(spark, encode_rare_occurrences)
        .groupBy("row_key")
        .agg(sorted_by_position["ids"].alias("rare_ids"))
    )
    joined = _texts_to_word_indices(texts, frequent_words).join(
        rare_ids, "row_key", "left"
    )
    return _assemble_token_ids(
        joined, frequent_ids, vocabulary.pieces if and_decode else None
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token `ids`, adding or replacing the `text` column.

    The token lookup table is bounded by the vocabulary size, so it is broadcast and joined map-side,
    preserving token order. As in the `tokenizers` library, special tokens are kept, unknown IDs are skipped,
    and invalid UTF-8 becomes U+FFFD. Null IDs are also skipped, and a null array decodes to an empty string.
    """
    token_bytes = vocabulary.pieces

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_token_ids(ids, token_bytes.value)

    return encoded.withColumn("text", decode_udf("ids"))


def build_word_table(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct `word` in the corpus with its `occurrences` count and token `ids`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _COUNTING_BATCH_BYTES):
            counts = split_words(batch["text"]).flatten().value_counts()
            yield pa.record_batch(counts.flatten(), ["word", "occurrences"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            yield batch.append_column("ids", encoder.encode_words(batch["word"]))

    partial_counts = documents.select(text_or_empty()).mapInArrow(
        count_words, "word string, occurrences long"
    )
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return word_counts.mapInArrow(
        encode_words, "word string, occurrences long, ids array<int>"
    )


def _split_by_frequency(
    word_table: DataFrame, max_words: int
) -> tuple[pa.Table, DataFrame]:
    """Split words into (frequent, rare), taking as many whole top frequency buckets as fit in `max_words`."""
    bucket = floor(log2("occurrences") * 8)
    is_short = octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
    bucket_counts = sorted(
        word_table.filter(is_short).groupBy(bucket).count().collect(), reverse=True
    )
    running_totals = accumulate(n_words for _, n_words in bucket_counts)
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(bucket_counts, running_totals)
        if total <= max_words
    ]
    is_frequent = is_short & (bucket >= top_buckets[-1]) if top_buckets else lit(False)
    frequent = (
        word_table.filter(is_frequent).select("word", "ids", "occurrences").toArrow()
    )
    # Give the most frequent words the smallest indices so the index arrays compress well.
    return frequent.sort_by([("occurrences", "descending")]), word_table.filter(
        ~is_frequent
    ).select("word", "ids")


def _index_words(
    batches: Iterator[pa.RecordBatch], frequent_words: _BroadcastColumn
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray, np.ndarray]]:
    """Yield small batches along with their words and each word's index in the frequent-word table.

    The hash join builds on the batch's distinct words because they are the smaller side.
    """
    frequent = frequent_words.open()
    for batch in split_batches_by_bytes(batches, "text", _TEXT_BATCH_BYTES):
        words = split_words(batch["text"])
        dict_encoded = pc.dictionary_encode(words.flatten())
        matches = pc.index_in(frequent, dict_encoded.dictionary)
        word_indices = np.full(len(dict_encoded.dictionary), _RARE_WORD_INDEX, np.int32)
        word_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        yield batch, words, word_indices[dict_encoded.indices.to_numpy()]


def _find_rare_word_occurrences(
    texts: DataFrame, frequent_words: _BroadcastColumn
) -> DataFrame:
    """Return one row per rare `word` occurrence, with its `position` among the text's rare words."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words, word_indices in _index_words(batches, frequent_words):
            rare_positions = np.flatnonzero(word_indices == _RARE_WORD_INDEX)
            rare_words = build_list_array(
                words.flatten().take(rare_positions),
                np.searchsorted(rare_positions, get_list_offsets(words)),
            )
            yield batch.select(["row_key"]).append_column("words", rare_words)

    rare_words_by_text = texts.mapInArrow(
        extract_rare_words, f"row_key {_get_row_key_type(texts)}, words array<string>"
    )
    return rare_words_by_text.select(
        "row_key", posexplode("words").alias("position", "word")
    )


def _texts_to_word_indices(
    texts: DataFrame, frequent_words: _BroadcastColumn
) -> DataFrame:
    """Encode each text as `n_words` compressed word indices (`numbers`), about a third of its original size."""

    def encode_word_indices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch, words, word_indices in _index_words(batches, frequent_words):
            offsets = get_list_offsets(words)
            compressed = [
                _compress(row_indices, codec)
                for row_indices in np.split(word_indices, offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "n_words": np.diff(offsets),
                    "numbers": compressed,
                }
            )

    return texts.mapInArrow(
        encode_word_indices,
        f"row_key {_get_row_key_type(texts)}, n_words int, numbers binary",
    )


def _assemble_token_ids(
    texts: DataFrame, frequent_ids: _BroadcastColumn, token_bytes: Broadcast | None
) -> DataFrame:
    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_lookup = frequent_ids.open()
        for batch in split_batches_by_bytes(
            batches, "numbers", _WORD_INDEX_BATCH_BYTES
        ):
            ids = _gather_ids_in_text_order(batch, id_lookup)
            decoded = (
                {"text": _decode_token_ids(ids, token_bytes.value)}
                if token_bytes
                else {}
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    projected = texts.select("row_key.doc_id", "n_words", "numbers", "rare_ids")
    return projected.mapInArrow(
        assemble_batches,
        "doc_id long, ids array<int>" + (", text string" if token_bytes else ""),
    )


def _gather_ids_in_text_order(
    batch: pa.RecordBatch, frequent_ids: pa.ListArray
) -> pa.ListArray:
    codec = pa.Codec("zstd")
    n_words = batch["n_words"].to_pylist()
    word_indices = np.concatenate(
        [
            _decompress(blob, n, codec)
            for blob, n in zip(batch["numbers"].to_pylist(), n_words)
        ]
    )
    is_rare = word_indices == _RARE_WORD_INDEX
    matched_ids = frequent_ids.take(word_indices[~is_rare])
    ids_per_word = pa.concat_arrays(
        [matched_ids, batch["rare_ids"].flatten().cast(matched_ids.type)]
    )
    text_order = (
        np.where(is_rare, len(matched_ids) + np.cumsum(is_rare), np.cumsum(~is_rare))
        - 1
    )
    return concatenate_list_groups(
        ids_per_word.take(text_order), np.cumsum([0, *n_words])
    )


def _decode_token_ids(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    texts = []
    for row_slice in split_ranges_by_size(
        np.diff(get_list_offsets(ids)), _IDS_PER_BATCH
    ):
        flat_ids = ids[row_slice].flatten().fill_null(-1).to_numpy()
        offsets, data = to_offsets_and_bytes(
            token_bytes.take(
                pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_bytes)))
            )
        )
        texts += from_offsets_and_bytes(
            data, offsets[get_list_offsets(ids[row_slice])], pa.binary()
        ).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _compress(values: np.ndarray, codec: pa.Codec) -> bytes:
    """Split int32 values into byte planes and compress them, exploiting the nearly constant high bytes."""
    return codec.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True
    )


def _decompress(compressed: bytes, count: int, codec: pa.Codec) -> np.ndarray:
    byte_planes = np.frombuffer(
        codec.decompress(compressed, 4 * count, asbytes=True), np.uint8
    ).reshape(4, count)
    return np.frombuffer(byte_planes.T.tobytes(), "<i4")


def _get_row_key_type(texts: DataFrame) -> str:
    return texts.schema["row_key"].dataType.simpleString()
