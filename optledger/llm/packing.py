"""Sequence packing: concatenate all documents' token ids and split them into fixed-length training sequences.

A document's offset in the token stream is a prefix sum, computed in two passes without a shuffle. The
first pass encodes the texts and records each one's offset within its partition. The partition totals
then give each partition's start offset, and the second pass splits at multiples of the sequence length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    substring,
)
from pyspark.sql.types import StructType

from optledger.llm.arrays import (
    split_batches_by_bytes,
    from_offsets_and_bytes,
    get_list_offsets,
)
from optledger.llm.documents import select_id_and_text
from optledger.llm.stages import materialize
from optledger.llm.vocabulary import Encoder, Vocabulary
from optledger.operators.frames import create_small_df

_BATCH_BYTES = 9 << 20


@dataclass(frozen=True)
class PackedCorpus:
    """A corpus packed into fixed-length sequences. Only the last sequence may be shorter.

    `pieces` has one row per document and sequence it overlaps: `doc_id`, `start` (token offset within
    the document), `length`, `doc_tokens`, `sequence_id`, `offset` within that sequence, and the
    token `ids`, stored as unsigned little-endian integers of `id_bytes` bytes each.
    """

    pieces: DataFrame
    n_tokens: int
    sequence_length: int
    id_bytes: int
    end_id: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)


def pack_sequences(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    sequence_length: int,
    end_id: int,
    id_bytes: int = 4,
) -> PackedCorpus:
    """Encode each row, append `end_id`, and split the concatenated token stream into sequences.

    A null or empty text yields only `end_id`, a long text spans multiple sequences, and duplicate
    rows are not removed. Documents are concatenated in input partition order. The first pass
    materializes that order, so a task retry can't change any offset.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one id")
    if id_bytes not in (2, 4) or max(vocabulary.size - 1, end_id) >= 256**id_bytes:
        raise ValueError(f"cannot store the vocabulary's ids in {id_bytes} bytes")

    encoded = materialize(
        _encode_documents(documents, vocabulary, end_id, id_bytes)
    ).rows
    # One row per first-pass task, which bounds the size of both the collect and the broadcast.
    partition_totals = sorted(
        encoded.groupBy("part").agg(F.sum("doc_tokens")).collect()
    )
    *start_offsets, n_tokens = accumulate(
        (total for _, total in partition_totals), initial=0
    )
    partition_offsets = create_small_df(
        documents.sparkSession,
        [
            (partition_id, start)
            for (partition_id, _), start in zip(partition_totals, start_offsets)
        ],
        StructType().add("part", "integer").add("part_start", "long"),
    )
    with_offsets = encoded.join(broadcast(partition_offsets), "part").withColumn(
        "first", col("part_start") + col("in_part")
    )
    return PackedCorpus(
        _cut(with_offsets, sequence_length, id_bytes),
        n_tokens,
        sequence_length,
        id_bytes,
        end_id,
    )


def _encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, id_bytes: int
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        partition_id = TaskContext.get().partitionId()
        batch_offset = 0
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            token_ids = encoder.encode_texts(batch["text"])
            offsets = get_list_offsets(token_ids)
            token_stream = np.insert(
                token_ids.flatten().to_numpy().astype(f"<u{id_bytes}"),
                offsets[1:],
                end_id,
            )
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id, np.int32),
                    "in_part": batch_offset + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": from_offsets_and_bytes(
                        token_stream, offsets * id_bytes, pa.binary()
                    ),
                }
            )
            batch_offset += len(token_stream)

    schema = "doc_id long, part int, in_part long, doc_tokens long, ids binary"
    return select_id_and_text(documents).mapInArrow(encode_partition, schema)


def _cut(encoded: DataFrame, sequence_length: int, id_bytes: int) -> DataFrame:
    # Referencing `ids` in the generator makes Spark read it once per document instead of once per piece.
    last_offset_sql = f"first + length(ids) div {id_bytes} - 1"
    sequence_ids = expr(
        f"sequence(first div {sequence_length}, ({last_offset_sql}) div {sequence_length})"
    )
    sequence_start = col("sequence_id") * sequence_length - col("first")
    start = greatest(sequence_start, lit(0))
    length = least(sequence_start + sequence_length, col("doc_tokens")) - start
    return encoded.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (start - sequence_start).alias("offset"),
        substring(
            "ids", (start * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
        ).alias("ids"),
    )
