"""Token alignment between a byte-level BPE tokenizer and a SentencePiece model.

Texts are split into words at spaces where both tokenizers are guaranteed to split. Each distinct
word in a chunk is aligned once, and is tokenized only if it is missing from the worker's cache.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from musterbook.llm.pieces import SPACE_MARKER
from musterbook.llm.texts import (
    Spans,
    TextBuffer,
    to_list_array,
    counts_to_offsets,
    sum_per_item,
)
from musterbook.llm.word_cache import WorkerLocal

# Per-worker memory budget for the cache of tokenized words.
LEXICON_BYTES = 2**26

_WORDS_PER_CALL = 32

# Bytes that cannot start a whitespace character. The four listed are the UTF-8 lead bytes of
# non-ASCII whitespace.
_IS_NON_SPACE_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


@dataclass(frozen=True)
class Alignment:
    """A chunk of texts, dictionary-encoded by word, with the token alignment of each word.

    ``uses`` holds the dictionary index of each word occurrence, and ``offsets`` groups them by
    text; a text without tokens has no occurrences. ``a`` and ``b`` hold each word's token ids.
    ``links`` holds ``a_id << 32 | b_id`` for each pair of tokens whose bytes overlap. ``a_closes``
    and ``b_closes`` flag the last token of each aligned group.
    """

    uses: np.ndarray
    offsets: np.ndarray
    a: pa.ListArray
    b: pa.ListArray
    links: pa.ListArray
    a_closes: np.ndarray
    b_closes: np.ndarray

    def per_text(
        self, word_lists: pa.ListArray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the list elements of each text's words, or sum their ``values`` if given."""
        offsets = word_lists.offsets.to_numpy()
        per_word = np.diff(offsets) if values is None else sum_per_item(values, offsets)
        return sum_per_item(per_word.take(self.uses), self.offsets)

    def groups(self) -> pa.StringArray:
        """Format each text's aligned token groups as ``a1,a2|b1;a3|b2,b3``."""
        sides = []
        for id_lists, is_group_end in (
            (self.a, self.a_closes),
            (self.b, self.b_closes),
        ):
            group_offsets = np.append(0, np.flatnonzero(is_group_end) + 1)
            sides.append(
                pc.binary_join(
                    to_list_array(id_lists.values.cast(pa.string()), group_offsets), ","
                )
            )
        groups = pc.binary_join_element_wise(*sides, "|")
        word_groups = pc.binary_join(
            to_list_array(groups, np.searchsorted(group_offsets, self.b.offsets)), ";"
        )
        return pc.binary_join(
            to_list_array(word_groups.take(self.uses), self.offsets), ";"
        )


@dataclass(frozen=True)
class TokenizerPair:
    """Tokenizers A (byte-level BPE) and B (SentencePiece), with the bytes of each token id."""

    a_definition: str
    b_definition: bytes
    a_bytes: pa.BinaryArray
    b_bytes: pa.BinaryArray

    @classmethod
    def load(cls, bpe_json_path: str, sentencepiece_path: str) -> TokenizerPair:
        """Load both tokenizer files on the driver. Executors don't need access to them.

        Raises ``ValueError`` if either tokenizer can produce tokens that span multiple words.
        """
        a_definition = Path(bpe_json_path).read_text(encoding="utf-8")
        pre_tokenizer = json.loads(a_definition)["pre_tokenizer"] or {}
        if pre_tokenizer.get("type") != "ByteLevel" or not pre_tokenizer.get(
            "use_regex", True
        ):
            raise ValueError(
                f"{bpe_json_path} isn't a byte-level tokenizer that splits words"
            )
        b_definition = Path(sentencepiece_path).read_bytes()
        model = SentencePieceProcessor(model_proto=b_definition)
        pieces = model.id_to_piece(list(range(len(model))))
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces):
            raise ValueError(f"{sentencepiece_path} has pieces that span several words")
        b_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(piece_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        ]
        a_bytes = _decode_byte_level_vocab(Tokenizer.from_str(a_definition))
        return cls(a_definition, b_definition, pa.array(a_bytes), pa.array(b_bytes))

    def aligner(self) -> Callable[[TextBuffer], Alignment]:
        """Return an executor-side function that aligns ``A(" " + text)`` with ``B(text)``."""
        max_cache_bytes = LEXICON_BYTES
        worker_cache = WorkerLocal(lambda: _WordTokenCache(self, max_cache_bytes))

        def align(texts: TextBuffer) -> Alignment:
            prefixed, spans = _words(texts)
            encoded = prefixed.cut(spans).dictionary_encode()
            tokens = worker_cache.get().find(encoded.dictionary)
            word_ids = encoded.indices.to_numpy()
            is_failed_word = tokens["a"].value_lengths().to_numpy() == 0
            word_counts = np.diff(spans.offsets)
            is_valid_text = (
                sum_per_item(is_failed_word.take(word_ids), spans.offsets) == 0
            )
            word_ids = word_ids[np.repeat(is_valid_text, word_counts)].astype(np.intp)
            return self._line_up(
                word_ids,
                counts_to_offsets(word_counts * is_valid_text),
                tokens["a"],
                tokens["b"],
            )

        return align

    def _line_up(
        self,
        word_ids: np.ndarray,
        offsets: np.ndarray,
        a: pa.ListArray,
        b: pa.ListArray,
    ) -> Alignment:
        """Align tokens by merging both sides' end offsets. Each resulting interval is one link."""
        a_ids = a.values.to_numpy().astype(int)
        b_ids = b.values.to_numpy().astype(int)
        a_ends = np.cumsum(pc.binary_length(self.a_bytes).to_numpy().take(a_ids))
        b_ends = np.cumsum(pc.binary_length(self.b_bytes).to_numpy().take(b_ids))
        end_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        end_flags[a_ends] = 1
        end_flags[b_ends] += 2
        a_closes = end_flags.take(a_ends) == 3
        b_closes = end_flags.take(b_ends) == 3
        end_flags = end_flags.compress(end_flags > 0)
        a_last_links = np.flatnonzero(end_flags != 2)
        b_last_links = np.flatnonzero(end_flags != 1)
        links = np.repeat(a_ids << 32, np.diff(a_last_links, prepend=-1))
        links |= np.repeat(b_ids, np.diff(b_last_links, prepend=-1))
        word_links = to_list_array(links, np.append(0, a_last_links + 1)[a.offsets])
        return Alignment(word_ids, offsets, a, b, word_links, a_closes, b_closes)


class _WordTokenCache:
    """A cache of tokenized words, looked up by hash and verified by comparing bytes.

    When full, it evicts the newer half. Common words tend to appear early, so most stay cached.
    """

    def __init__(self, pair: TokenizerPair, max_bytes: int) -> None:
        self._pair, self._max_bytes = pair, max_bytes
        self._a = Tokenizer.from_str(pair.a_definition)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=pair.b_definition)
        self._words = self._tokenize(pa.array([], pa.binary()))
        # Sorted entries that pack a word's hash (upper 40 bits) and row number (lower 24 bits).
        self._index = np.zeros(0, np.uint64)

    def find(self, words: pa.BinaryArray) -> pa.RecordBatch:
        """Return the token ids ``a`` and ``b`` of distinct words, tokenizing cache misses.

        Both lists are empty for a word that fails to round-trip through either tokenizer.
        """
        if self._words.nbytes + self._index.nbytes > self._max_bytes:
            self._words = self._words[: len(self._words) // 2]
            self._index = self._index[self._index & 0xFFFFFF < len(self._words)]
        buffer = TextBuffer.of(words)
        hashes = (
            buffer.hashes(
                Spans(buffer.offsets[:-1], buffer.offsets[1:] - 1, buffer.offsets)
            )
            << 24
        )
        rows = np.zeros(len(words), np.int64)
        misses = np.argsort(hashes)
        if len(self._index):
            rows[misses] = (
                self._index[np.searchsorted(self._index[:-1], hashes[misses])]
                & 0xFFFFFF
            )
            is_miss = pc.not_equal(self._words["word"].take(rows), words)
            misses = misses[is_miss.to_numpy(zero_copy_only=False)[misses]]
        rows[misses] = len(self._words) + np.arange(len(misses))
        new_entries = hashes[misses] | rows[misses].view(np.uint64)
        self._index = np.sort(np.append(self._index, new_entries), kind="stable")
        self._words = pa.concat_batches(
            [self._words, self._tokenize(words.take(misses))]
        )
        return self._words.select(["a", "b"]).take(rows)

    def _tokenize(
        self, words: pa.BinaryArray, batch_size: int = _WORDS_PER_CALL
    ) -> pa.RecordBatch:
        """Tokenize words in batches. If a batch fails to round-trip, retry its words one by one."""
        lengths = pc.binary_length(words).to_numpy()
        word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8, lengths.sum())
        is_joinable = np.append(
            _find_shared_boundaries(word_bytes)[counts_to_offsets(lengths)[:-1]], False
        )
        is_joinable[::batch_size] = False
        line_offsets = np.flatnonzero(~is_joinable)
        lines = pc.binary_join(to_list_array(words, line_offsets), b"")
        strings = [line.decode(errors="replace") for line in lines.to_pylist()]
        a = _to_id_lists(map(self._encode_a, strings), len(self._pair.a_bytes))
        b = _to_id_lists(
            (self._b.encode(line[1:]) for line in strings), len(self._pair.b_bytes)
        )
        sides = {"a": (a, self._pair.a_bytes), "b": (b, self._pair.b_bytes)}
        is_valid_line = np.logical_and(
            *(_check_round_trip(*side, lines) for side in sides.values())
        )
        is_valid_word = np.repeat(is_valid_line, np.diff(line_offsets))
        word_offsets = counts_to_offsets(lengths * is_valid_word)
        columns = {"word": words}
        for name, (id_lists, token_bytes) in sides.items():
            ids = id_lists.filter(is_valid_line).values
            token_offsets = counts_to_offsets(
                pc.binary_length(token_bytes).take(ids).to_numpy()
            )
            columns[name] = to_list_array(
                ids, np.searchsorted(token_offsets, word_offsets)
            )
        tokenized = pa.record_batch(columns)
        if batch_size == 1 or is_valid_word.all():
            return tokenized
        rows = np.where(
            is_valid_word,
            np.arange(len(words)),
            len(words) + np.cumsum(~is_valid_word) - 1,
        )
        return pa.concat_batches(
            [tokenized, self._tokenize(words.filter(~is_valid_word), 1)]
        ).take(rows)

    def _encode_a(self, line: str) -> list[int]:
        """Encode a line with tokenizer A.

        A batch of one skips the offset tracking that ``encode`` does and starts no threads.
        """
        return self._a.encode_batch_fast([line], add_special_tokens=False)[0].ids


def _find_shared_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag where both tokenizers split: spaces neither after a space nor before whitespace."""
    is_boundary = data == 0x20
    is_boundary[1:] &= data[:-1] != 0x20
    is_boundary[:-1] &= _IS_NON_SPACE_BYTE[data[1:]]
    return is_boundary


def _words(texts: TextBuffer) -> tuple[TextBuffer, Spans]:
    """Prefix each text with a space and split it into words."""
    data = np.append(np.uint8(0x20), texts.data)
    is_boundary = _find_shared_boundaries(data)
    is_boundary[texts.offsets[:-1] + 1] = False
    is_boundary[texts.offsets], data[texts.offsets] = True, 0x20
    boundaries = np.flatnonzero(is_boundary)
    non_empty = np.flatnonzero(np.diff(boundaries) > 1)
    spans = Spans(
        boundaries[non_empty],
        boundaries[non_empty + 1],
        np.searchsorted(boundaries[non_empty], texts.offsets),
    )
    return TextBuffer(data, texts.offsets), spans


def _to_id_lists(encoded: Iterable[list[int]], vocab_size: int) -> pa.ListArray:
    dtype = np.min_scalar_type(vocab_size)
    arrays = [np.array(ids, dtype) for ids in encoded]
    return to_list_array(
        np.concatenate([np.zeros(0, dtype), *arrays]),
        counts_to_offsets([*map(len, arrays)]),
    )


def _check_round_trip(
    id_lists: pa.ListArray, token_bytes: pa.BinaryArray, lines: pa.BinaryArray
) -> np.ndarray:
    """Return whether each list of token ids decodes back to the bytes of its line."""
    decoded = pc.binary_join(
        to_list_array(token_bytes.take(id_lists.values), id_lists.offsets.to_numpy()),
        b"",
    )
    return pc.equal(decoded, lines).to_numpy(zero_copy_only=False)


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token id.

    Visible Latin-1 characters map to themselves; code points from U+0100 encode the other bytes.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin1 = dict(enumerate(remapped_bytes, 256))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [token.translate(to_latin1).encode("latin-1", "replace") for token in tokens]
