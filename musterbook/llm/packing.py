"""Pack tokenized documents, in order, into fixed-length training sequences.

Documents are range-partitioned by id into sorted shards, and each shard is tokenized and packed
locally. Dynamic programming chooses the cuts that minimize the cost of padding and lost context.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from musterbook.llm.rows import RangeShards, rebatch_by_size, build_row_key
from musterbook.llm.texts import TextBuffer, iter_text_chunks, counts_to_offsets, ranges
from musterbook.llm.word_cache import WorkerLocal, Tokens, WordCache

# Bytes of text optimized at a time. Each block ends in a partially filled sequence.
BLOCK_BYTES = 2**23

# Matches a token that ends a sentence or contains a line feed ("Ċ" in byte-level vocabularies).
_SENTENCE_END_PATTERN = r"[.!?][\"')\]]*{word_end}$|[\nĊ]"

# Latin-1 letters with optional trailing punctuation, which covers most words in Western languages.
_PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
_PLAIN_LETTERS = "".join(filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256))))

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)


@dataclass(frozen=True)
class PackingCosts:
    """The sequence length and the penalty for each type of cut, measured in padding tokens.

    A cut between documents is free. A sentence is cut only if it is longer than
    ``inside_sentence``, and only at multiples of that value. A sequence whose length is a power of
    two needs no padding, but costs ``short_sequence`` because it must be batched with sequences of
    the same length for training.
    """

    length: int = 4096
    between_sentences: int = 32
    inside_sentence: int = 128
    short_sequence: int = 1024


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    costs: PackingCosts = PackingCosts(),
    shard_bytes: int = 6 * 2**20,
) -> DataFrame:
    """Tokenize documents, split their token ids into pieces and assign each piece to a sequence.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. Each document is encoded as its
    token ids followed by ``end_id``; null or empty text yields only ``end_id``. All rows are
    packed, including duplicates, in ``doc_id`` order with nulls first.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian
    32-bit integers. Sequence ids increase in document order but are not consecutive. The output is
    deterministic for a given set of rows.
    """
    encoder = WorkerLocal(
        partial(_CachingEncoder, Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    keyed_docs = docs.select(
        *build_row_key(), F.col("doc_id").cast("long"), F.col("text").cast("binary")
    )
    shards = RangeShards.plan(
        keyed_docs, F.coalesce(F.octet_length("text"), F.lit(0)) + 8, shard_bytes
    )
    return shards.sort(keyed_docs).mapInArrow(
        partial(_pack_shard, encoder, end_id, costs), _PIECES_SCHEMA
    )


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, costs: PackingCosts
) -> np.ndarray:
    """Return the minimum-cost cuts from the first to the last of the ascending ``positions``.

    A padded sequence costs ``length`` slots regardless of its content, so a position's best
    predecessor is the cheapest position at most ``length`` before it. A monotonic queue provides
    this sliding-window minimum in amortized constant time.
    """
    window_starts = np.searchsorted(positions, positions - costs.length).tolist()
    transitions = _iter_unpadded_transitions(positions, costs)
    step_to, step_from, step_cost = next(transitions)
    min_costs = [0]
    predecessors = [0]
    queue = deque([0])
    for i, penalty in enumerate(penalties[1:].tolist(), 1):
        while queue[0] < window_starts[i]:
            queue.popleft()
        source = queue[0]
        cost = min_costs[source] + costs.length
        while step_to == i:
            if min_costs[step_from] + step_cost < cost:
                source = step_from
                cost = min_costs[step_from] + step_cost
            step_to, step_from, step_cost = next(transitions)
        cost += penalty
        while queue and min_costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)
        min_costs.append(cost)
        predecessors.append(source)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return positions[path[::-1]]


def _iter_unpadded_transitions(
    positions: np.ndarray, costs: PackingCosts
) -> Iterator[tuple[int, int, int]]:
    """Yield (to, from, cost) for positions a power of two apart, in order, then a sentinel."""
    index = np.full(positions[-1] + 1 + costs.length, -1, np.int32)
    index[positions] = np.arange(len(positions))
    sizes = 2 ** np.arange((costs.length - 1).bit_length())
    sources = index[positions[:, None] - sizes]
    targets, size_idx = np.nonzero(sources >= 0)
    step_costs = sizes[size_idx] + costs.short_sequence
    yield from zip(
        targets.tolist(), sources[targets, size_idx].tolist(), step_costs.tolist()
    )
    yield -1, 0, 0


class _CachingEncoder:
    """Tokenizer wrapper that caches tokens per word if doing so encodes a probe text identically."""

    _PROBE = f"One, two's  3.\n\tfour\r\n(five) six {_PLAIN_LETTERS}.,;:!?"
    _WORDS_PER_CALL = 512

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        sentence_end_regex = re.compile(
            _SENTENCE_END_PATTERN.format(word_end=re.escape(word_suffix))
        )
        sentence_end_ids = [
            token_id
            for token, token_id in vocabulary.items()
            if sentence_end_regex.search(token)
        ]
        self.ends_sentence = np.isin(
            np.arange(max(vocabulary.values()) + 1), sentence_end_ids
        )
        self._spellings = {
            ord(letter): self._spelling(letter) for letter in _PLAIN_LETTERS
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join([self._PROBE, *(token.content for token in added_tokens)])
        per_word_ids = self._encode_words(probe.encode().split())[0].tolist()
        self._cache = (
            WordCache(self._encode_words)
            if per_word_ids == self._whole(probe)
            else None
        )

    def encode(self, texts: TextBuffer) -> Tokens:
        if self._cache:
            return self._cache.tokenize(texts, texts.words())
        ids = [np.array(self._whole(text), np.int32) for text in texts.strings()]
        return np.concatenate(ids), counts_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _spelling(self, letter: str) -> str:
        """Return the letter after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        parts = (
            [(letter, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(letter)
        )
        return "".join(part for part, _ in parts)

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[bytes]) -> Tokens:
        """Encode plain words directly with the model, and the rest in space-joined batches."""
        strings = [word.decode(errors="replace") for word in words]
        ids = []
        word_indices = []
        fallback_indices = []
        tokenize = self._tokenizer.model.tokenize
        for i, plain_match in enumerate(map(_PLAIN_WORD_PATTERN.fullmatch, strings)):
            if plain_match:
                letters, punctuation = plain_match.groups()
                tokens = tokenize(letters.translate(self._spellings))
                ids += [
                    token.id
                    for token in (
                        tokens + tokenize(punctuation) if punctuation else tokens
                    )
                ]
                word_indices += [i] * (len(ids) - len(word_indices))
            else:
                fallback_indices.append(i)
        for batch_start in range(0, len(fallback_indices), self._WORDS_PER_CALL):
            batch_indices = fallback_indices[
                batch_start : batch_start + self._WORDS_PER_CALL
            ]
            batch_words = [strings[i] for i in batch_indices]
            encoding = self._tokenizer.encode(
                " ".join(batch_words), add_special_tokens=False
            )
            char_to_word = np.repeat(
                batch_indices, [len(word) + 1 for word in batch_words]
            )
            ids += encoding.ids
            word_indices += char_to_word[
                [start for start, _ in encoding.offsets]
            ].tolist()
        word_indices = np.array(word_indices, np.intp)
        ordered_ids = np.array(ids, np.int32)[np.argsort(word_indices, kind="stable")]
        return ordered_ids, counts_to_offsets(
            np.bincount(word_indices, minlength=len(words))
        )


def _pack_shard(
    encoder: WorkerLocal[_CachingEncoder],
    end_id: int,
    costs: PackingCosts,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    num_sequences = 0
    for block in rebatch_by_size(batches, "text", BLOCK_BYTES):
        chunks = [
            encoder.get().encode(texts)
            for _, texts in iter_text_chunks(block["text"], 2**20)
        ]
        ids = np.concatenate([chunk_ids for chunk_ids, _ in chunks])
        token_counts = np.concatenate([np.diff(offsets) for _, offsets in chunks])
        ends_sentence = np.insert(
            encoder.get().ends_sentence[ids], np.cumsum(token_counts), False
        )
        token_stream = np.insert(ids, np.cumsum(token_counts), end_id).astype("<u4")
        doc_offsets = counts_to_offsets(token_counts + 1)
        cuts = find_optimal_cuts(
            *_find_candidate_cuts(doc_offsets, ends_sentence, costs), costs
        )

        piece_offsets = np.union1d(cuts, doc_offsets)
        doc_idx = np.searchsorted(doc_offsets, piece_offsets[:-1], "right") - 1
        sequence_idx = np.searchsorted(cuts, piece_offsets[:-1], "right") - 1
        buffers = [
            None,
            pa.py_buffer((4 * piece_offsets).astype(np.int32)),
            pa.py_buffer(token_stream),
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                "length": np.diff(piece_offsets),
                "doc_tokens": token_counts[doc_idx] + 1,
                "sequence_id": (block["shard"][0].as_py() << 32)
                + num_sequences
                + sequence_idx,
                "offset": piece_offsets[:-1] - cuts[sequence_idx],
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
            }
        )
        num_sequences += len(cuts) - 1


def _find_candidate_cuts(
    doc_offsets: np.ndarray, ends_sentence: np.ndarray, costs: PackingCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allowed cut positions and their penalties. An end id stays with its sentence."""
    penalties = np.full(len(ends_sentence) + 1, -1, np.int32)
    penalties[1:][ends_sentence] = costs.between_sentences
    penalties[doc_offsets[1:] - 1] = -1
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    stride = min(costs.inside_sentence, costs.length)
    num_inner_cuts = (np.diff(boundaries) - 1) // stride
    penalties[
        np.repeat(boundaries[:-1], num_inner_cuts) + stride * ranges(1, num_inner_cuts)
    ] = costs.inside_sentence
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]
