"""Tokenizes documents and splits the token ids into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shopwright.llm.arrays import Ragged
from shopwright.llm.tasks import blocks, limit_arrow_batch_size, sanitized_text

_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 10_000


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize documents into one row per piece: `doc_id`, zero-based `piece`, `start`, `length` and `ids`.

    `eos_id` is appended to every document, so null or empty text yields only that token. Only documents longer than
    `max_length` tokens are split: the first piece holds the remainder and the rest are full length. Ids are stored as
    little-endian uint32. Special token strings in the text are encoded as ordinary text. Duplicate rows each produce
    their own pieces, and other columns are dropped. The tokenizer file is read on the driver and broadcast, so
    executors do not need a local copy.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in blocks(batches):
            encoder = encoder or Encoder.for_task(tokenizer_broadcast.value)
            tokens = encoder.encode(block["text"])
            doc_lengths = tokens.lengths + 1
            piece_counts = -(-doc_lengths // max_length)
            doc_indices = Ragged.from_lengths(
                np.repeat(np.arange(len(block)), piece_counts), piece_counts
            )
            piece_indices = doc_indices.places()
            ends = (
                doc_lengths[doc_indices.values]
                - (piece_counts[doc_indices.values] - 1 - piece_indices) * max_length
            )
            lengths = np.minimum(ends, max_length)
            ids = Ragged.from_lengths(
                np.insert(tokens.values, tokens.offsets[1:], eos_id), lengths
            ).to_bytes()
            columns = [
                block["doc_id"].take(doc_indices.values),
                piece_indices.astype(np.int32),
                ends - lengths,
                lengths,
                ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    return (
        limit_arrow_batch_size(docs)
        .select(docs["doc_id"].cast("long"), sanitized_text())
        .mapInArrow(tokenize_partition, _SCHEMA)
    )


class Encoder:
    """Per-worker tokenizer. Caches token ids by word if the tokenizer never merges a space into the preceding word."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        config = json.loads(definition)
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        self._by_word = (
            not config["normalizer"]
            and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
        )
        self._by_word &= all(token["special"] for token in config["added_tokens"])
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    @classmethod
    def for_task(cls, broadcast_value: dict) -> "Encoder":
        """Get or create the encoder for a broadcast `definition`, and clear its word cache.

        The encoder is stored in the broadcast value so later tasks on the same worker reuse it. Each discarded
        tokenizer leaks a few megabytes, which would accumulate over many tasks.
        """
        if "encoder" not in broadcast_value:
            broadcast_value["encoder"] = cls(broadcast_value["definition"])
        broadcast_value["encoder"]._forget()
        return broadcast_value["encoder"]

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if not self._by_word:
            ids = [encoded.ids for encoded in self._encode(texts.to_pylist())]
            return Ragged.from_lengths(
                np.fromiter(chain.from_iterable(ids), "<u4"), list(map(len, ids))
            )
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        text_bytes = Ragged.from_bytes(texts)
        boundaries = _find_word_boundaries(text_bytes)
        words = Ragged(text_bytes.values, boundaries).to_bytes().dictionary_encode()
        cache_matches = pc.index_in(words.dictionary, self._words)
        cache_indices = cache_matches.fill_null(-1).to_numpy().copy()
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            cache_matches.null_count
        )
        self._learn(words.dictionary.filter(cache_matches.is_null()))
        tokens = self._ids.take(cache_indices[words.indices.to_numpy()])
        return Ragged(
            tokens.values,
            tokens.offsets[np.searchsorted(boundaries, text_bytes.offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = Ragged.from_lengths(np.zeros(0, "<u4"), [])

    def _learn(self, words: pa.Array) -> None:
        """Encode new words in large batches and add them to the cache.

        Byte-level token strings have one character per byte, so word boundaries can be recovered from token lengths.
        """
        word_strings = words.cast(pa.string())
        batches = (
            word_strings.slice(start, _WORDS_PER_CALL).to_pylist()
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = (
            self._encode([batch], is_pretokenized=True)[0].ids for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            Ragged.from_bytes(words).offsets[1:],
            "right",
        )
        self._ids = Ragged(
            np.append(self._ids.values, ids),
            np.append(self._ids.offsets, len(self._ids.values) + ends),
        )
        self._words = pa.concat_arrays([self._words, words])


def _find_word_boundaries(text_bytes: Ragged) -> np.ndarray:
    """Return byte offsets that no token or pre-tokenizer rule spans, determined from ASCII bytes only.

    Boundaries fall between texts, after a letter followed by a non-letter, before a space adjacent to a visible
    character, and on both sides of a line feed between two visible characters.
    """
    codes = text_bytes.values
    is_visible = (codes > ord(" ")) & (codes < 0x7F)
    is_letter = ((codes | 0x20) >= ord("a")) & ((codes | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[text_bytes.offsets] = True
    visible_before = np.roll(is_visible, 1) & ~is_boundary[:-1]
    visible_after = np.roll(is_visible, -1) & ~is_boundary[1:]
    is_single_newline = (codes == ord("\n")) & visible_before & visible_after
    is_boundary[:-1] |= np.roll(is_letter, 1) & ~is_letter & (codes < 0x80)
    is_boundary[:-1] |= (codes == ord(" ")) & (
        visible_before | visible_after
    ) | is_single_newline
    is_boundary[1:] |= is_single_newline
    return np.flatnonzero(is_boundary)
