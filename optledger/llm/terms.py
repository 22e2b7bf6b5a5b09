"""Extract classifier terms from text: lowercased words and their prefix stems, as 32-bit hashes."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from optledger.llm.arrays import (
    concatenate_list_groups,
    build_list_array,
    get_list_offsets,
)

# Each word yields one term per prefix length. The longest prefix represents the whole word.
_TERM_PREFIX_LENGTHS = np.array([4, 5, 6, 7, 24])
_MULTIPLIERS = np.frombuffer(
    hashlib.shake_128(b"terms").digest(8 * _TERM_PREFIX_LENGTHS[-1]), "<u8"
)


def extract_hashed_terms(texts: pa.Array) -> pa.ListArray:
    """Return each text's terms, with duplicates. Words are alphanumeric runs; each distinct token is hashed once."""
    tokens = pc.ascii_split_whitespace(texts)
    dict_encoded = pc.dictionary_encode(tokens.flatten())
    parts = pc.split_pattern_regex(
        pc.utf8_lower(dict_encoded.dictionary), r"[^\pL\pM\pN]+"
    )
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    word_offsets = np.append(0, np.cumsum(is_word))[get_list_offsets(parts)]
    terms = build_list_array(
        _hash_prefixes(parts.flatten().filter(is_word)).ravel(),
        word_offsets * len(_TERM_PREFIX_LENGTHS),
    )
    return concatenate_list_groups(
        terms.take(dict_encoded.indices), get_list_offsets(tokens)
    )


def _hash_prefixes(words: pa.Array) -> np.ndarray:
    """Compute a multilinear hash of the code points, using a cumulative sum to hash all prefixes in one pass."""
    width = _TERM_PREFIX_LENGTHS[-1]
    code_points = (
        words.to_numpy(zero_copy_only=False)
        .astype(f"U{width}")
        .view(np.uint32)
        .reshape(-1, width)
    )
    prefix_sums = np.cumsum(code_points * _MULTIPLIERS, axis=1)[
        :, _TERM_PREFIX_LENGTHS - 1
    ]
    return (prefix_sums >> np.uint64(32)).astype(np.int32)
