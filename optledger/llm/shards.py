"""Write packed sequences to binary shards in training order.

A keyed permutation assigns each sequence a slot (its position in training order), and each range
of slots becomes one shard of raw token ids in fixed-size records. A trainer reads the files
sequentially and can resume from any slot with a single seek. The output directory contains:

    shard-000000.bin ...   the sequence data
    index/                 Parquet, one row per sequence: its location, checksum and documents
    manifest.json          the `ShardLayout`; written last, so output without it is incomplete
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import batched, groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from optledger.llm.packing import PackedCorpus
from optledger.llm.permutation import FeistelPermutation
from optledger.llm.stages import low_disk_writes
from optledger.operators.frames import with_computed_once
from optledger.storage.files import Folder

_MANIFEST = "manifest.json"
_INDEX = pa.schema(
    [
        (name, pa.int64())
        for name in ("slot", "sequence_id", "shard", "byte_offset", "n_tokens", "crc32")
    ]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "doc_offsets")]
)
_INDEX_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot in the shard files."""

    n_sequences: int
    sequence_length: int
    id_bytes: int
    pad_id: int
    sequences_per_shard: int

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)


def write_shards(
    corpus: PackedCorpus, path: str, key: str, *, sequences_per_shard: int = 16_384
) -> DataFrame:
    """Write a packed corpus to the new directory `path`, permuted by `key`, and return the index.

    The index contains `slot`, `sequence_id`, `shard`, `byte_offset`, `n_tokens` (excluding padding),
    the `crc32` of the stored bytes, and the sequence's `doc_ids` and `doc_offsets`. The one partial
    sequence is padded with the end token id. An empty corpus produces a manifest and no shards.

    Shards are written in two batches, so only half of the corpus is held in shuffle files at a time.
    Each shard is moved to its final path once complete, and a retried task writes identical bytes.
    """
    spark = corpus.pieces.sparkSession
    folder = Folder(spark, path)
    if folder.names("*"):
        raise FileExistsError(f"{path} is not empty")
    folder.make("index")
    layout = ShardLayout(
        corpus.n_sequences,
        corpus.sequence_length,
        corpus.id_bytes,
        corpus.end_id,
        sequences_per_shard,
    )
    pieces_df = _with_slots(corpus, key).withColumn(
        "shard", expr(f"slot div {sequences_per_shard}")
    )

    midpoint = -(-layout.n_shards // 2)
    with low_disk_writes(spark):
        for shards in filter(None, [range(midpoint), range(midpoint, layout.n_shards)]):
            _write_shard_batch(pieces_df, shards, folder.uri(), layout).write.mode(
                "append"
            ).parquet(folder / "index")
    folder.create(_MANIFEST, json.dumps(asdict(layout), indent=1))
    return spark.read.schema(from_arrow_schema(_INDEX)).parquet(folder / "index")


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. Does not require a Spark session."""
    fs, root = _file_system(path)
    with fs.open_input_stream(f"{root}/{_MANIFEST}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    first_shard, records_to_skip = divmod(
        min(first_slot, layout.n_sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.n_shards):
        with fs.open_input_file(_shard_path(root, shard)) as file:
            file.seek(records_to_skip * layout.stride if shard == first_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, f"<u{layout.id_bytes}")


def _with_slots(corpus: PackedCorpus, key: str) -> DataFrame:
    permutation = FeistelPermutation(corpus.n_sequences, key)

    @arrow_udf("long")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation(sequence_ids.to_numpy()))

    pieces_df = corpus.pieces.select("sequence_id", "offset", "doc_id", "ids")
    return with_computed_once(pieces_df, "slot", assign_slots("sequence_id"))


def _write_shard_batch(
    pieces_df: DataFrame, shards: range, uri: str, layout: ShardLayout
) -> DataFrame:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in batch.to_pylist())
        for shard, shard_pieces in groupby(pieces, itemgetter("shard")):
            for index_rows in batched(
                _write_shard(shard_pieces, shard, uri, layout), _INDEX_ROWS_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(list(index_rows), _INDEX)

    # Slots are contiguous, so the partition boundaries are known without sampling.
    batch_df = pieces_df.where(col("shard").between(shards[0], shards[-1]))
    partitioned_df = batch_df.repartitionById(
        len(shards), (col("shard") - shards[0]).cast("int")
    )
    return partitioned_df.sortWithinPartitions("slot", "offset").mapInArrow(
        write_partition, from_arrow_schema(_INDEX)
    )


def _write_shard(
    pieces: Iterable[dict], shard: int, uri: str, layout: ShardLayout
) -> Iterator[dict]:
    fs, root = _file_system(uri)
    temp_path = f"{root}/_draft-{uuid4().hex}"
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for slot, slot_pieces in groupby(pieces, itemgetter("slot")):
            slot_pieces = list(slot_pieces)
            ids = b"".join(piece["ids"] for piece in slot_pieces)
            n_tokens = len(ids) // layout.id_bytes
            record = ids + layout.pad_id.to_bytes(layout.id_bytes, "little") * (
                layout.sequence_length - n_tokens
            )
            file.write(record)
            yield {
                "slot": slot,
                "sequence_id": slot_pieces[0]["sequence_id"],
                "shard": shard,
                "byte_offset": slot % layout.sequences_per_shard * layout.stride,
                "n_tokens": n_tokens,
                "crc32": zlib.crc32(record),
                "doc_ids": [piece["doc_id"] for piece in slot_pieces],
                "doc_offsets": [piece["offset"] for piece in slot_pieces],
            }
    fs.move(temp_path, _shard_path(root, shard))


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:06d}.bin"


def _file_system(path: str) -> tuple[FileSystem, str]:
    return (
        FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
        if ":/" in path
        else (LocalFileSystem(), path)
    )
