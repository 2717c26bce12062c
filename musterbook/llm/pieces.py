"""SentencePiece encoding and decoding as Spark column expressions, for unigram and BPE models.

The ``sentencepiece`` package loads the model file and applies its normalization rules. Segmentation
is a batched Viterbi search over the words that are not yet in the worker's cache.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from musterbook.llm.texts import (
    Spans,
    TextBuffer,
    to_code_points,
    to_list_array,
    map_texts,
    counts_to_offsets,
    ranges,
)
from musterbook.llm.viterbi import Viterbi
from musterbook.llm.word_cache import WorkerLocal, Tokens, WordCache

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

_CHUNK_BYTES = 2**20
_IDS_PER_PASS = 2**17


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model. User-defined symbols are treated as normal pieces."""

    definition: bytes
    search: Viterbi
    piece_ids: np.ndarray
    byte_ids: np.ndarray
    surfaces: TextBuffer
    loses_space: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file on the driver; executors don't need access to it."""
        model_proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=model_proto)
        pieces = model.id_to_piece(list(range(len(model))))
        normal_ids, byte_ids, surfaces = [], [], []
        for piece_id, piece in enumerate(pieces):
            if model.is_byte(piece_id):
                byte_ids.append(piece_id)
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]))
            else:
                normal_ids.append(piece_id)
                surfaces.append(piece.replace(SPACE_MARKER, " "))
        vocabulary = {
            pieces[piece_id]: model.get_score(piece_id) for piece_id in normal_ids
        }
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in vocabulary):
            raise ValueError(f"{path} has pieces that span several words")
        # BPE models score their pieces by rank, unigram models by log probability.
        viterbi = Viterbi(
            vocabulary, all(score.is_integer() for score in vocabulary.values())
        )
        adds_dummy_prefix = model.normalize("a").startswith(SPACE_MARKER)
        return cls(
            model_proto,
            viterbi,
            np.array([*normal_ids, model.unk_id()], np.int32),
            np.array(byte_ids, np.int32),
            TextBuffer.of(surfaces),
            np.array(
                [
                    adds_dummy_prefix and piece.startswith(SPACE_MARKER)
                    for piece in pieces
                ]
            ),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each text as piece ids, without BOS or EOS; null or empty text yields no ids.

        Out-of-vocabulary characters use byte fallback, or the unknown id if the model lacks it.
        Ties between paths go to the shorter last piece, then the shorter piece before it, etc.
        Texts are encoded independently and never truncated, so duplicate rows get the same ids.
        As a column expression, this leaves other columns unchanged and supports empty DataFrames.
        """
        tokenize = self._tokenizer()

        def encode_batch(texts: TextBuffer) -> dict[str, pa.Array]:
            return {"ids": to_list_array(*tokenize(texts))}

        return map_texts(text, encode_batch, "ids array<int>", _CHUNK_BYTES)["ids"]

    def encode_and_check(self, text: Column | str) -> Column:
        """Return a struct of ``ids`` and ``round_trip``, true if they decode to the original text.

        The round trip fails if normalization is lossy or the text contains ``SPACE_MARKER``.
        """
        tokenize = self._tokenizer()

        def check_round_trip(texts: TextBuffer) -> dict[str, pa.Array]:
            ids, offsets = tokenize(texts)
            decoded = _decode_to_bytes(self.surfaces, self.loses_space, ids, offsets)
            is_lossless = pc.equal(decoded, pa.array(texts.strings(), pa.binary()))
            return {"ids": to_list_array(ids, offsets), "round_trip": is_lossless}

        return map_texts(
            text, check_round_trip, "ids array<int>, round_trip boolean", _CHUNK_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of ids to text; a null array decodes to an empty string.

        Control ids are dropped. Null and out-of-vocabulary ids are treated as the unknown id, and
        invalid UTF-8 bytes become the replacement character.
        """
        surfaces = self.surfaces
        strips_space = self.loses_space
        unk_id = self.piece_ids[-1]

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = counts_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            chunk_starts = np.flatnonzero(
                np.diff(offsets[:-1] // _IDS_PER_PASS, prepend=-1)
            )
            chunks = []
            for start, stop in pairwise([*chunk_starts, len(id_lists)]):
                chunk_ids = flat_ids[offsets[start] : offsets[stop]].astype(np.intp)
                chunk_ids[(chunk_ids < 0) | (chunk_ids >= len(surfaces))] = unk_id
                chunk_offsets = offsets[start : stop + 1] - offsets[start]
                chunks.append(
                    _decode_to_bytes(surfaces, strips_space, chunk_ids, chunk_offsets)
                )
            return pa.concat_arrays(chunks)

        return F.make_valid_utf8(
            F.arrow_udf(decode_batch, "binary")(ids).cast("string")
        )

    def _tokenizer(self) -> Callable[[TextBuffer], Tokens]:
        worker_state = WorkerLocal(
            lambda: (
                SentencePieceProcessor(model_proto=self.definition),
                WordCache(self._split),
            )
        )

        def tokenize(texts: TextBuffer) -> Tokens:
            model, cache = worker_state.get()
            normalized = TextBuffer.of(
                [model.normalize(string) for string in texts.strings()]
            )
            return cache.tokenize(normalized, _words(normalized))

        return tokenize

    def _split(self, words: list[bytes]) -> Tokens:
        code_points, offsets = to_code_points([word.decode() for word in words])
        best_path = self.search.split(code_points, offsets)
        is_unk = best_path == self.search.unknown
        counts = (best_path >= 0).astype(np.intp)
        if len(self.byte_ids):
            counts[is_unk] += np.searchsorted(
                [0x80, 0x800, 0x10000], code_points[is_unk], "right"
            )
        else:
            is_consecutive_unk = is_unk & np.roll(is_unk, 1)
            is_consecutive_unk[offsets[:-1]] = False
            counts[is_consecutive_unk] = 0
        ids = np.repeat(self.piece_ids[best_path], counts)
        if len(self.byte_ids):
            fallback_bytes = code_points[is_unk].tobytes().decode("utf-32-le").encode()
            ids[np.repeat(is_unk, counts)] = self.byte_ids[
                np.frombuffer(fallback_bytes, np.uint8)
            ]
        return ids, counts_to_offsets(counts)[offsets]


def _words(normalized: TextBuffer) -> Spans:
    """Split normalized texts into words, starting a new word at each run of space markers."""
    data, (first, second, third) = normalized.data, SPACE_MARKER.encode()
    spaces = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_word_start = np.zeros(len(data), bool)
    is_word_start[spaces[np.diff(spaces, prepend=-4) > 3]] = True
    non_empty = normalized.sizes > 0
    is_word_start[normalized.offsets[:-1][non_empty]] = True
    starts = np.flatnonzero(is_word_start)
    stops = np.roll(starts, -1)
    offsets = np.searchsorted(starts, normalized.offsets)
    stops[offsets[1:][non_empty] - 1] = normalized.offsets[1:][non_empty] - 1
    return Spans(starts, stops, offsets)


def _decode_to_bytes(
    surfaces: TextBuffer, strips_space: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Decode each list of ids to bytes, stripping the leading space added during encoding."""
    starts = surfaces.offsets.take(ids)
    sizes = surfaces.sizes.take(ids)
    non_empty_indices = np.append(np.flatnonzero(sizes), len(ids))
    first_indices = non_empty_indices[np.searchsorted(non_empty_indices, offsets[:-1])]
    first_indices = first_indices[first_indices < offsets[1:]]
    starts[first_indices] += strips_space[ids[first_indices]]
    sizes[first_indices] -= strips_space[ids[first_indices]]
    byte_offsets = counts_to_offsets(sizes)[offsets].astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(surfaces.data.take(ranges(starts, sizes))),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
