"""NumPy and Arrow utilities for vectorized processing of document batches."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split `values` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from an Arrow array of numeric lists, which must not contain nulls."""
        return cls.from_lengths(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @classmethod
    def from_bytes(cls, strings: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """Build from an Arrow string or binary array without nulls, reinterpreting its bytes as `dtype`."""
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(
            offsets, np.int32, len(strings) + 1, 4 * strings.offset
        ).astype(np.int64)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, an array aligned with `values`, over each row. Empty rows sum to 0."""
        non_empty = self.lengths > 0
        segment_sums = np.add.reduceat(weights, self.offsets[:-1][non_empty])
        totals = np.zeros(len(self), segment_sums.dtype)
        totals[non_empty] = segment_sums
        return totals

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        shifts = starts - np.cumsum(lengths) + lengths
        return Ragged.from_lengths(
            self.values[np.repeat(shifts, lengths) + np.arange(lengths.sum())], lengths
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean `mask`, preserving the number of rows."""
        return Ragged.from_lengths(self.values[mask], self.sums(mask))

    def distinct(self, max_copies: int = 1) -> "Ragged":
        """Sort each row ascending, keeping up to `max_copies` of each value. Values must be integers in [0, 2^31)."""
        pairs = np.sort((self.owners() << 32) | self.values)
        pairs = pairs[pairs != np.append(np.full(max_copies, -1), pairs)[: len(pairs)]]
        return Ragged.from_lengths(
            pairs.astype(np.int32), np.bincount(pairs >> 32, minlength=len(self))
        )

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values and their counts within that row."""
        vocab, codes = np.unique(self.values, return_inverse=True)
        pairs, counts = np.unique((self.owners() << 32) | codes, return_counts=True)
        return (
            Ragged.from_lengths(
                vocab[pairs.astype(np.int32)],
                np.bincount(pairs >> 32, minlength=len(self)),
            ),
            counts,
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )


@dataclass(frozen=True)
class HashTable:
    """An array-backed hash table for non-negative integer keys, with linear probing and a maximum load factor of 0.5."""

    keys: np.ndarray
    values: np.ndarray
    bits: int

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        """Build a table from distinct `keys`. Later keys take priority when they collide on a free slot."""
        bits = max(2 * len(keys) - 1, 1).bit_length()
        table = cls(np.full(1 << bits, -1), np.zeros(1 << bits, values.dtype), bits)
        slots = hash_to_slots(keys.view(np.uint64), bits)
        while len(keys):
            free = table.keys[slots] < 0
            table.keys[slots[free]] = keys[free]
            inserted = table.keys[slots] == keys
            table.values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % (1 << bits)
        return table

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value for each key (0 if missing) and a boolean mask of the keys that were found."""
        slots = hash_to_slots(keys.view(np.uint64), self.bits)
        found = self.keys.take(slots) == keys
        pending = np.flatnonzero(~found)
        while len(pending := pending[self.keys[slots[pending]] >= 0]):
            slots[pending] = (slots[pending] + 1) % len(self.keys)
            found[pending] = self.keys[slots[pending]] == keys[pending]
            pending = pending[~found[pending]]
        return self.values.take(slots), found


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each integer, using the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """Map each unsigned 64-bit key to one of 2^bits slots using Fibonacci hashing."""
    return ((keys * GOLDEN_RATIO_64) >> np.uint64(64 - bits)).astype(np.int32)


def row_hashes(rows: Ragged) -> np.ndarray:
    """Return a 64-bit hash of each row of bytes or code points."""
    return splitmix64(rows.sums(splitmix64((rows.places() << 32) | rows.values)))


def hash_ngrams(words: Ragged, ngram_sizes: Sequence[int], bits: int) -> Ragged:
    """Return the hash slots of each word and its character n-grams, which may include word boundary markers."""
    padded = Ragged.from_lengths(
        np.insert(words.values, words.offsets[:-1], 0), words.lengths + 1
    )
    num_positions = len(padded.values)
    symbols = np.append(padded.values, np.zeros(max(ngram_sizes), np.uint64))
    remaining_length = np.repeat(words.lengths + 2, padded.lengths) - padded.places()
    slots = np.full((num_positions, len(ngram_sizes) + 1), -1, np.int32)
    slots[padded.offsets[:-1], -1] = hash_to_slots(row_hashes(words), bits)
    rolling_hashes = np.full(num_positions, GOLDEN_RATIO_64)
    for n in range(1, max(ngram_sizes) + 1):
        rolling_hashes = (
            rolling_hashes ^ symbols[n - 1 : n - 1 + num_positions]
        ) * GOLDEN_RATIO_64
        if n in ngram_sizes:
            slots[:, ngram_sizes.index(n)] = np.where(
                remaining_length >= n, hash_to_slots(rolling_hashes, bits), -1
            )
    return Ragged(slots.ravel(), padded.offsets * slots.shape[1]).where(
        slots.ravel() >= 0
    )


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Tokenize on ASCII whitespace and return each text's token ids along with the vocabulary they index."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    token_ids = Ragged.from_lengths(
        encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
    )
    return (
        token_ids.where(
            pc.binary_length(encoded.dictionary).to_numpy()[token_ids.values] > 0
        ),
        encoded.dictionary,
    )
