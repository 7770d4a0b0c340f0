"""Vectorized encoding and decoding of text columns with a byte-level BPE tokenizer."""

import json
import os
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stargauge.llm.words import SPACE, slice_by_size, text_bytes, slice_texts, to_binary
from stargauge.runtime.arrays import counts_to_offsets, to_ragged_lists

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"

# Words are deduplicated within batches of this size, so each distinct word is encoded once per batch.
DEDUP_BATCH_BYTES = 16 << 20
ENCODE_BATCH_BYTES = 16 << 10

# Byte-level vocabularies map these bytes to themselves and all others to consecutive code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def load_vocabulary(path: str | None = None) -> SimpleNamespace:
    """Load a tokenizer file into a broadcastable object. Defaults to `DEFAULT_FILE` in `$TOKENIZER_DIR`.

    The result holds the `tokenizer`, the bytes of each token ID (`spellings`) and the added tokens
    (`special_strings`). The file is read only by the process that builds the query plan.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_FILE}."
        )
    config_json = Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(config_json)):
        raise ValueError(
            "The tokenizer must be a byte-level BPE that leaves text and spaces as they are."
        )
    tokenizer = Tokenizer.from_str(config_json)
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
    specials = {
        token_id: token.content
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    token_bytes = [
        (
            specials[token_id].encode()
            if token_id in specials
            else token.translate(byte_decoder).encode("latin-1")
        )
        for token_id, token in enumerate(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        )
    ]
    return SimpleNamespace(
        tokenizer=tokenizer,
        spellings=pa.array(token_bytes),
        special_strings=[*specials.values()],
    )


def encode(vocabulary: SimpleNamespace, texts: pa.Array) -> pa.ListArray:
    """Encode each text as token IDs without adding special tokens. Nulls are treated as empty strings.

    Tokens never span a word and the whitespace after it, so texts can be split at those boundaries. Encoding only
    the distinct segments and reassembling their IDs is many times faster than encoding the full texts.
    """
    data, text_offsets = text_bytes(texts)
    offsets = _part_offsets(data, text_offsets)
    segments = to_binary(data, offsets).dictionary_encode()
    ids = _encode_distinct(vocabulary, segments.dictionary).take(segments.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(offsets, text_offsets)), ids.values
    )


def decode(token_bytes: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Decode concatenated token ID sequences of the given `lengths` into strings."""
    return pc.binary_join(to_ragged_lists(lengths, token_bytes.take(ids)), b"").cast(
        pa.string()
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    alters_text = any(
        config.get(step) for step in ("normalizer", "truncation", "padding")
    )
    spans_whitespace = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    return uses_byte_level_regex and not (
        pre_tokenizer.get("add_prefix_space") or alters_text or spans_whitespace
    )


def _ends_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is guaranteed not to be whitespace.

    In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    """
    last, second_last, third_last = (
        data.take(positions - lag, mode="clip") for lag in (1, 2, 3)
    )
    return (
        (last > SPACE)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | (data == ord("\n"))


def _part_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.append(_is_space_or_newline(data), True)
    whitespace_positions = np.flatnonzero(is_boundary[:-1])
    is_boundary[whitespace_positions] = _ends_word(data, whitespace_positions)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_distinct(vocabulary: SimpleNamespace, segments: pa.Array) -> pa.ListArray:
    """Encode adjacent segments in one call where no token can span them, then split the IDs by byte length."""
    data, offsets = text_bytes(segments)
    starts = offsets[:-1]
    is_chunk_start = ~(_is_space_or_newline(data[starts]) & _ends_word(data, starts))
    is_chunk_start[
        [rows.start for rows in slice_by_size(np.diff(offsets), ENCODE_BATCH_BYTES)]
    ] = True
    chunks = to_binary(data, np.append(starts[is_chunk_start], len(data))).cast(
        pa.large_string()
    )
    encoded = [
        np.array(
            vocabulary.tokenizer.encode(chunk, add_special_tokens=False).ids, np.int32
        )
        for rows in slice_texts(chunks)
        for chunk in chunks[rows].to_pylist()
    ]
    ids = np.concatenate([np.empty(0, np.int32), *encoded])
    token_offsets = counts_to_offsets(
        pc.binary_length(vocabulary.spellings).to_numpy()[ids]
    )
    return to_ragged_lists(np.diff(np.searchsorted(token_offsets, offsets)), ids)
