"""Count tokens per document, for budgeting a training run and finding texts that exceed a context window."""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from optledger.llm.arrays import split_ranges_by_size, split_batches_by_bytes
from optledger.llm.documents import select_id_and_text
from optledger.llm.vocabulary import load_tokenizer

# Matches a single space between two words. SentencePiece represents a space as U+2581.
_SAFE_BOUNDARY = re.compile(r" (?<=[^\s\u2581] )(?=\S)")
_MAX_CACHE_BYTES = 4 << 20
_PROBE_TEXT = "It's 1,024 of the\n\nnaïve  (words), isn't it? 漢字 and so on. "


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    batch_bytes: int = 256 << 10,
    piece_chars: int = 4096,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row. Both counts are 0 for a null or empty text.

    The tokenizer is a `tokenizers` file (`.json`) or a `sentencepiece` model (`.model`). BOS and EOS
    tokens are not counted. Python workers return counts rather than tokens, and there is no shuffle.
    Each tokenizer call receives about `batch_bytes` of text, so its memory use is independent of
    document length: texts longer than `piece_chars` are split at spaces that cannot affect the token
    count. Only a span with no such space is tokenized whole.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )
    is_sentencepiece = tokenizer_path.endswith(".model")

    def compute_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _TokenCounter(definition.value, is_sentencepiece)
        for batch in split_batches_by_bytes(batches, "text", batch_bytes):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = counter.count(
                batch["text"].to_pylist(), batch_bytes, piece_chars
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return select_id_and_text(documents).mapInArrow(
        compute_lengths, "doc_id long, n_bytes long, n_tokens long"
    )


class _TokenCounter:
    """Counts tokens within a task. Text splitting is disabled if it changes the token count of a probe text."""

    def __init__(self, definition: bytes, is_sentencepiece: bool):
        if is_sentencepiece:
            processor = SentencePieceProcessor(model_proto=definition)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
        else:
            tokenizer = load_tokenizer(definition)
            self._encode = lambda texts: tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        self._restores_space = is_sentencepiece
        self._remembered: dict[str, int] = {}
        self._remembered_bytes = 0
        self._may_split = sum(self._lengths(self._split(_PROBE_TEXT, 1))) == sum(
            self._lengths([_PROBE_TEXT])
        )

    def count(self, texts: list[str], batch_bytes: int, piece_chars: int) -> np.ndarray:
        pieces_by_text = [
            self._split(text, piece_chars) if self._may_split else [text]
            for text in texts
        ]
        text_indices = np.repeat(
            np.arange(len(texts)), [len(pieces) for pieces in pieces_by_text]
        )
        pieces = [piece for text_pieces in pieces_by_text for piece in text_pieces]
        totals = np.zeros(len(texts), np.int64)
        for batch_slice in split_ranges_by_size(
            np.array([len(piece.encode()) for piece in pieces]), batch_bytes
        ):
            np.add.at(
                totals,
                text_indices[batch_slice],
                self._lengths_by_word(pieces[batch_slice]),
            )
        return totals

    def _lengths_by_word(self, texts: list[str]) -> list[int]:
        """Count tokens, encoding only uncached words and each text's first word, which has no leading space."""
        if not self._may_split:
            return self._lengths(texts)
        if self._remembered_bytes > _MAX_CACHE_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        words_by_text = [_SAFE_BOUNDARY.split(text) for text in texts]
        first_word_counts = self._lengths([words.pop(0) for words in words_by_text])
        uncached = list(set().union(*words_by_text).difference(self._remembered))
        prefix = "" if self._restores_space else " "
        if uncached:
            self._remembered.update(
                zip(uncached, self._lengths([prefix + word for word in uncached]))
            )
            self._remembered_bytes += len("".join(uncached).encode())
        return [
            sum(map(self._remembered.__getitem__, words), count)
            for words, count in zip(words_by_text, first_word_counts)
        ]

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(tokens) for tokens in self._encode(texts)]

    def _split(self, text: str, piece_chars: int) -> list[str]:
        pieces, start = [], 0
        while boundary := _SAFE_BOUNDARY.search(text, start + piece_chars):
            pieces.append(text[start : boundary.start()])
            start = boundary.end() if self._restores_space else boundary.start()
        return [*pieces, text[start:]]
