"""Convert texts to sets of word n-grams (shingles), range-partitioned into fragments of one global order."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from optledger.llm.arrays import split_batches_by_bytes, build_list_array

FRAGMENTS = 8
_BATCH_BYTES = 2 << 20


def with_segments(
    df: DataFrame, shingle_words: int, n_fragments: int = FRAGMENTS
) -> DataFrame:
    """Replace `text` with the `size` of its shingle set and its `segments` in the first `n_fragments` fragments.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `shingle_words`
    words yields one shingle of all its words, or none if it has no words. Shingles are stored as 63-bit
    hashes, which define the global order. The hash space is split into `FRAGMENTS` equal ranges
    (fragments), so load is balanced in any language. A segment is the part of a set in one fragment.
    """
    upper_bounds = np.arange(1, n_fragments + 1, dtype=np.uint64) * np.uint64(
        (1 << 63) // FRAGMENTS
    )

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            shingle_sets = [
                _build_shingle_set(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
            ends = np.array(
                [shingles.searchsorted(upper_bounds) for shingles in shingle_sets]
            )
            selected = np.concatenate(
                [shingles[:end] for shingles, end in zip(shingle_sets, ends[:, -1])]
            ).view(np.int64)
            segments = build_list_array(
                selected, np.append(0, np.diff(ends, prepend=0).cumsum())
            )
            yield (
                batch.drop_columns("text")
                .append_column("size", pa.array(map(len, shingle_sets), pa.int64()))
                .append_column(
                    "segments",
                    build_list_array(
                        segments, np.arange(len(shingle_sets) + 1) * n_fragments
                    ),
                )
            )

    passthrough_fields = (f"{name} {dtype}" for name, dtype in df.drop("text").dtypes)
    schema = ", ".join(
        [*passthrough_fields, "size long", "segments array<array<long>>"]
    )
    return df.withColumn("text", col("text").cast("binary")).mapInArrow(
        build_segments, schema
    )


def _build_shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if len(word_hashes) == 0:
        return word_hashes
    width = min(shingle_words, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        mixed_hashes = (shingles ^ shingles >> np.uint64(29)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        shingles = mixed_hashes + word_hashes[offset : offset + len(shingles)]
    shingles = np.sort(shingles >> np.uint64(1))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]
