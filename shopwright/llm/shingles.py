"""Hashed word shingle sets, MinHash signatures, and set similarity search within a tile."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopwright.llm.arrays import Ragged, row_hashes, splitmix64, split_words


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields one shingle of all its words. A text with no words yields none.
    """
    words, vocabulary = split_words(pc.ascii_lower(texts))
    word_hashes = np.append(
        row_hashes(Ragged.from_bytes(vocabulary))[words.values],
        np.zeros(shingle_size, np.uint64),
    )
    positions = words.places()
    remaining_words = np.repeat(words.lengths, words.lengths) - positions
    shingle_hashes = np.zeros(len(positions), np.uint64)
    for offset in range(shingle_size):
        shingle_hashes = splitmix64(
            shingle_hashes
            ^ (
                word_hashes[offset : offset + len(positions)]
                * (remaining_words > offset)
            )
        )
    shingles = Ragged(shingle_hashes, words.offsets).where(
        (remaining_words >= shingle_size) | (positions == 0)
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    return shingles.where(
        (shingles.values != np.roll(shingles.values, 1)) | (shingles.places() == 0)
    )


def compute_set_digests(sets: Ragged) -> pa.Array:
    """Compute a 128-bit fingerprint of each set."""
    digest_halves = np.column_stack(
        [sets.sums(sets.values), sets.sums(splitmix64(sets.values))]
    )
    return Ragged.from_lengths(digest_halves.ravel(), np.full(len(sets), 2)).to_bytes()


def compute_minhash_signatures(sets: Ragged, n_permutations: int) -> Ragged:
    """Compute a MinHash signature of length `n_permutations` for each set. Empty sets get all zeros."""
    non_empty_rows = np.flatnonzero(sets.lengths)
    signatures = np.zeros((len(sets), n_permutations), np.uint64)
    permuted = np.empty_like(sets.values)
    for i, multiplier in enumerate(
        splitmix64(np.arange(n_permutations)) | np.uint64(1)
    ):
        np.multiply(sets.values, multiplier, out=permuted)
        signatures[non_empty_rows, i] = np.minimum.reduceat(
            permuted, sets.offsets[non_empty_rows]
        )
    return Ragged.from_lengths(
        signatures.view(np.int64).ravel(), np.full(len(sets), n_permutations)
    )


def find_tile_edges(tile: pa.Table, min_matches: int, min_jaccard_pct: int) -> pa.Table:
    """Return edges (`a`, `b`) that connect the tile's components wherever they contain a pair of similar sets.

    Each row flagged `probes` finds candidates by merging the posting lists of its `prefix` over the `indexed` rows.
    The remaining, longer posting lists are skipped; their collisions are counted from the candidates' signatures.
    Candidates with at least `min_matches` collisions are verified by exact Jaccard similarity on their `shingles`,
    unless they are already connected to the row.
    """
    components, labels = np.unique(tile["component"].to_numpy(), return_inverse=True)
    initial_labels = labels.copy()
    is_probe = tile["probes"].to_numpy()
    is_indexed = tile["indexed"].to_numpy()
    signatures = Ragged.from_lists(tile["signature"]).values.reshape(len(tile), -1)
    prefixes, n_posting_lists = _dictionary_encode(tile["prefix"])
    sets, n_shingles = _dictionary_encode(tile["shingles"])
    sizes = sets.lengths
    in_probe_set = np.zeros(n_shingles, bool)
    indexed_prefixes = prefixes.where(is_indexed[prefixes.owners()])
    list_lengths = np.bincount(indexed_prefixes.values, minlength=n_posting_lists)
    posting_lists = Ragged.from_lengths(
        indexed_prefixes.owners()[np.argsort(indexed_prefixes.values)], list_lengths
    )

    is_pending = np.ones(len(tile), bool)
    for row in np.flatnonzero(is_probe):
        is_pending[row] = False
        is_eligible = is_pending & (labels != labels[row])
        if not is_eligible.any():
            continue
        candidates = np.flatnonzero(
            np.bincount(posting_lists.take(prefixes[row]).values, minlength=len(tile))
            * is_eligible
        )
        candidates = candidates[
            100 * np.minimum(sizes[candidates], sizes[row])
            >= min_jaccard_pct * np.maximum(sizes[candidates], sizes[row])
        ]
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1) >= min_matches
        ]
        candidate_sets = sets.take(candidates)
        in_probe_set[sets[row]] = True
        overlap = candidate_sets.sums(in_probe_set[candidate_sets.values])
        in_probe_set[sets[row]] = False
        should_merge = np.zeros(len(components), bool)
        should_merge[
            labels[
                candidates[
                    100 * overlap
                    >= min_jaccard_pct * (sizes[candidates] + sizes[row] - overlap)
                ]
            ]
        ] = True
        labels[should_merge[labels]] = labels[row]

    roots = np.empty_like(components)
    roots[initial_labels] = components[labels]
    return pa.table(
        {"a": components[roots != components], "b": roots[roots != components]}
    )


def _dictionary_encode(lists: pa.ChunkedArray) -> tuple[Ragged, int]:
    """Encode list values as zero-based ids, returning the encoded lists and the dictionary size."""
    rows = Ragged.from_lists(lists)
    encoded = pa.array(rows.values).dictionary_encode()
    return Ragged(encoded.indices.to_numpy(), rows.offsets), len(encoded.dictionary)
