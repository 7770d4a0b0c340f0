"""Vectorized word splitting for Arrow batches, using byte ranges to avoid creating a Python object per word."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stargauge.runtime.arrays import expand_ranges, counts_to_offsets

# Approximate bytes of text per kernel call, regardless of batch size. A longer text is processed whole.
SLICE_BYTES = 1 << 20

SPACE = ord(" ")
LIMB_BYTES = 8
LIMB_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(LIMB_BYTES + 1)], np.uint64
)

# The multipliers of the SplitMix64 finaliser, and the 64-bit golden ratio.
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _build_lowercase_table(word_characters: str) -> bytes:
    return bytes(
        byte if byte > 0x7F or chr(byte) in word_characters else SPACE
        for byte in range(256)
    ).lower()


# Translation tables for word splitting, which map every separator to a space. The last two also
# lowercase A-Z. Non-ASCII characters are always treated as word characters.
BY_WHITE_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LETTERS_AND_DIGITS = _build_lowercase_table(string.ascii_letters + string.digits)
LETTERS = _build_lowercase_table(string.ascii_letters)


class Words:
    """The words in a batch of texts, indexed consecutively. Text i contains words `bounds[i]:bounds[i + 1]`.

    `starts` and `ends` are byte offsets into the concatenated texts, where each text is followed by one space.
    A null text has no words.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        data, offsets = text_bytes(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b" "
            )
        )
        self._data = np.frombuffer(
            data.tobytes().translate(translation_table) + b" " * LIMB_BYTES, np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self._data != SPACE, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def hashes(self, word_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word (all words by default)."""
        starts = self.starts[word_indices]
        sizes = self.ends[word_indices] - starts
        hashes = mix_hash(self.limbs(starts, sizes)) + sizes.astype(np.uint64)
        long_words = np.flatnonzero(sizes > LIMB_BYTES)
        parent_indices, limb_indices = expand_ranges(
            1, (sizes[long_words] - 1) // LIMB_BYTES
        )
        parent_indices = long_words[parent_indices]
        byte_offsets = limb_indices * LIMB_BYTES
        limbs = self.limbs(
            starts[parent_indices] + byte_offsets, sizes[parent_indices] - byte_offsets
        )
        np.add.at(
            hashes,
            parent_indices,
            mix_hash(limbs + limb_indices.astype(np.uint64) * GOLDEN),
        )
        return mix_hash(hashes)

    def limbs(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian uint64."""
        windows = np.ndarray(
            len(self._data) - LIMB_BYTES + 1, "<u8", self._data, strides=(1,)
        )
        return windows[starts] & LIMB_MASKS[np.minimum(sizes, LIMB_BYTES)]

    def spelled(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of all words, each followed by one space, and the word offsets."""
        mask = self._data != SPACE
        mask[self.ends] = True
        return self._data[mask], counts_to_offsets(self.ends - self.starts + 1)

    def phrases(self, start_indices: np.ndarray, stop_indices: np.ndarray) -> pa.Array:
        """Return word ranges as binary strings, with one space after every word."""
        data, offsets = self.spelled()
        word_bytes = data.tobytes()
        ranges = zip(offsets[start_indices].tolist(), offsets[stop_indices].tolist())
        return pa.array([word_bytes[start:end] for start, end in ranges], pa.binary())


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values ^= values >> 27
    values *= MIX_SECOND
    values ^= values >> 31
    return values


def sequence_hashes(word_hashes: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each row in a matrix of word hashes."""
    hashes = np.zeros(len(word_hashes), np.uint64)
    for column in word_hashes.T:
        hashes *= GOLDEN
        hashes += column
    return mix_hash(hashes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group rows into contiguous slices totalling roughly `target_size` each. Rows are never split or dropped."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text column into contiguous slices of roughly `target_bytes` each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds roughly `target_bytes` in its `text` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_texts(batch["text"], target_bytes)
    )


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `kernel` one slice at a time. The kernel's first argument must be text."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(column[rows] for column in columns))
                for rows in slice_texts(columns[0])
            ]
        )

    # Mark as nondeterministic so the optimizer does not inline the UDF into downstream filters and run it twice.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()
