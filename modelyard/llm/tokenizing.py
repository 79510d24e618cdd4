"""Texts to token ids with a vocabulary file of the ``tokenizers`` library."""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from modelyard.errors import TooLargeError
from modelyard.llm import documents
from modelyard.llm.batches import (
    Columns,
    binary_array,
    iter_chunks,
    flat_bytes,
    map_partitions,
    lengths_to_offsets,
)
from modelyard.llm.words import Words

MAX_VOCABULARY_BYTES = 64 * 2**20
# In each Python worker; enough for over a million words.
MAX_CACHE_BYTES = 64 * 2**20

ID_TYPE = np.dtype("<u4")

_PUNCTUATION = ".,;:!?)#$%&*"
_PROBE_TEXT = "  It's one\ttext,\n\nin  2 Lines... " + "".join(
    f"a{m}b{m}{m}'s " for m in _PUNCTUATION
)
_SEPARATOR = "~"
_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})


def read_vocabulary(name: str) -> bytes:
    """A vocabulary file that is small enough to broadcast. Relative names lie in TOKENIZER_DIR."""
    path = (
        Path(name)
        if Path(name).is_absolute()
        else Path(os.environ["TOKENIZER_DIR"], name)
    )
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise TooLargeError(f"{path} has more than {MAX_VOCABULARY_BYTES:,} bytes")
    return path.read_bytes()


def tokenize(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """``doc_id`` and the ``ids`` of each whole text, as little-endian unsigned 32-bit integers.

    No special token is added but ``end_id``, which is all that a null or empty text has. Every
    input row gives one row, also if it is repeated or its id is null. Other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        _Encoder(read_vocabulary(vocabulary))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            parts = list(iter_chunks([batch]))
            for part, (data, ends) in zip(
                parts, encoder.value.encode([p["text"] for p in parts])
            ):
                offsets = ends // ID_TYPE.itemsize
                ended = np.insert(data.view(ID_TYPE), offsets[1:], end_id)
                yield part["doc_id"], binary_array(
                    ended, offsets + np.arange(len(offsets))
                )

    return map_partitions(
        documents.select_texts(docs), encode, "doc_id bigint, ids binary"
    )


@dataclass
class _Encoder:
    """A worker's tokenizer. If words don't affect each other, each is encoded only once."""

    definition: bytes
    remembered: pa.Table = field(default_factory=_CACHE_SCHEMA.empty_table)

    def encode(
        self, parts: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each array of texts, the bytes of all its ids and each text's offset among them."""
        if not self._works_by_word:
            yield from (
                flat_bytes(self._encode_each(texts.to_pylist())) for texts in parts
            )
            return
        spellings, offsets = zip(
            *((w.spellings(), w.offsets) for w in map(_pretokenize, parts))
        )
        coded = pa.concat_arrays(spellings).dictionary_encode()
        ids = self._recall(coded.dictionary.cast(pa.large_string()))
        first = 0
        for own in offsets:
            data, word_offsets = flat_bytes(
                ids.take(coded.indices.slice(first, own[-1]))
            )
            yield data, word_offsets[own]
            first += own[-1]

    def _recall(self, words: pa.Array) -> pa.Array:
        places = np.array(pc.index_in(words, self.remembered["word"]).fill_null(-1))
        new = words.filter(places < 0)
        places[places < 0] = len(self.remembered) + np.arange(len(new))
        learnt = pa.table([new, self._encode_words(new)], schema=_CACHE_SCHEMA)
        known = pa.concat_tables([self.remembered, learnt])
        # Frequent words come early, so a full memory is left as it is.
        if known.nbytes <= MAX_CACHE_BYTES:
            self.remembered = known
        return known["ids"].take(places).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.ChunkedArray:
        """One call for many words is far cheaper. It fails only if a word holds the separator."""
        encoded = []
        for some in batched(words.to_numpy(zero_copy_only=False), 256):
            ids = flat_bytes(self._encode_each([f" {_SEPARATOR} ".join([*some, ""])]))[
                0
            ]
            is_end = ids.view(ID_TYPE) == self._separator
            if len(ends := np.flatnonzero(is_end)) == len(some):
                offsets = np.append(0, ends - np.arange(len(ends)))
                encoded.append(binary_array(ids.view(ID_TYPE)[~is_end], offsets))
            else:
                encoded.append(self._encode_each(some))
        return pa.chunked_array(encoded, pa.large_binary())

    def _encode_each(self, texts: Sequence[str]) -> pa.Array:
        lists = [
            encoding.ids
            for some in batched(texts, 256)
            for encoding in self._tokenizer.encode_batch_fast(
                list(some), add_special_tokens=False
            )
        ]
        ids = np.fromiter(chain.from_iterable(lists), ID_TYPE)
        return binary_array(ids, lengths_to_offsets(list(map(len, lists))))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core; the library would otherwise start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _separator(self) -> int:
        """The separator's id, or -1 if it isn't one token."""
        ids = self._tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        return ids[0] if len(ids) == 1 else -1

    @cached_property
    def _works_by_word(self) -> bool:
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + " ".join(added)
        words = (
            _pretokenize(pa.array([probe]))
            .spellings()
            .cast(pa.large_string())
            .to_pylist()
        )
        whole, *pieces = self._encode_each([probe, *words]).to_pylist()
        return whole == b"".join(pieces)


def _pretokenize(texts: pa.Array) -> Words:
    """Words without their capital, and cut before marks, which leaves fewer different ones."""
    words = Words.of(texts)
    data, starts = words.data.copy(), words.edges[::2]
    data[starts[(data[starts] - ord("A") < 26) & (data[starts + 1] < 0x80)]] |= 32
    signs = np.flatnonzero(data - ord("!") < 32)
    is_mark = np.isin(data[signs], list(_PUNCTUATION.encode()))
    cuts = signs[is_mark & ((data[signs - 1] | 32) - ord("a") < 26)]
    places = np.searchsorted(words.edges, cuts)
    edges = np.insert(words.edges, np.repeat(places, 2), np.repeat(cuts, 2))
    return Words(
        data, edges, words.offsets + np.searchsorted(places, 2 * words.offsets)
    )
