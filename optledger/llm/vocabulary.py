"""Load a byte-level BPE vocabulary and split texts into words that can be encoded independently."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from optledger.llm.arrays import (
    split_ranges_by_size,
    concatenate_list_groups,
    from_offsets_and_bytes,
    build_list_array,
    get_list_offsets,
    to_offsets_and_bytes,
)

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_WORDS_PER_RUN = 256
_BYTES_PER_CALL = 128 << 10


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and the bytes of each token id, both broadcast to the executors."""

    definition: Broadcast
    pieces: Broadcast
    size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a `tokenizers` file. Raises `ValueError` unless words can be encoded independently of their context."""
        definition = Path(path).read_bytes()
        config = json.loads(definition)
        if not _encodes_word_by_word(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_bytes = _build_token_bytes(config)
        return cls(
            spark.sparkContext.broadcast(definition),
            spark.sparkContext.broadcast(token_bytes),
            len(token_bytes),
        )


class Encoder:
    """Encodes Arrow arrays within a task. Output matches the `tokenizers` library with no special tokens added."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = load_tokenizer(vocabulary.definition.value)
        self._piece_bytes = pc.binary_length(vocabulary.pieces.value).to_numpy()

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word only once."""
        words = split_words(texts)
        dict_encoded = pc.dictionary_encode(words.flatten())
        return concatenate_list_groups(
            self.encode_words(dict_encoded.dictionary).take(dict_encoded.indices),
            get_list_offsets(words),
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        The library's per-call overhead is as high as the cost of encoding a word, so adjacent words that
        cannot merge are encoded as one text. Word boundaries are then recovered from token byte lengths.
        """
        offsets, data = to_offsets_and_bytes(words)
        is_run_boundary = ~_find_word_starts(data)[offsets]
        is_run_boundary[::_WORDS_PER_RUN] = True
        runs = from_offsets_and_bytes(data, offsets[is_run_boundary], pa.string())
        encoded = [
            np.array(encoding.ids, np.int32)
            for batch_slice in split_ranges_by_size(
                np.diff(offsets[is_run_boundary]), _BYTES_PER_CALL
            )
            for encoding in self._tokenizer.encode_batch_fast(
                runs[batch_slice].to_pylist(), add_special_tokens=False
            )
        ]
        ids = np.concatenate([np.zeros(0, np.int32), *encoded])
        return build_list_array(
            ids,
            np.searchsorted(np.cumsum(self._piece_bytes[ids]), offsets, side="right"),
        )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text losslessly into words that keep their leading whitespace. No token spans two words."""
    offsets, data = to_offsets_and_bytes(texts)
    is_word_start = _find_word_starts(data)
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return build_list_array(
        from_offsets_and_bytes(data, word_offsets, pa.string()),
        np.searchsorted(word_offsets, offsets),
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to `len(data)`, true where a space or newline follows definite non-whitespace."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_word_start[1:] & (data >= 0x80)) + 1
    is_word_start[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _WIDE_SPACE_BYTES
    )
    return is_word_start


def _encodes_word_by_word(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _build_token_bytes(config: dict) -> pa.Array:
    """Return each token id's bytes. The file stores printable Latin-1 bytes as is and maps the rest to U+0100 and up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate((byte for byte in range(0x100) if byte not in printable), start=0x100)
    )
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )
