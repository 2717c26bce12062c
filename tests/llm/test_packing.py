"""Tests for sequence packing against full-text tokenization and a naive search for optimal cuts."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from musterbook.llm import PackingCosts, pack_documents
from musterbook.llm.packing import find_optimal_cuts
from musterbook.llm.queries import PACKING_TOKENIZER, packed_documents
from musterbook.llm.texts import counts_to_offsets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_column,
)
from tests.support import CLUSTER_LIKE_SETTINGS, collect_rows, settings


def get_tokenizer_path(name=PACKING_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


def sort_and_check_pieces(pieces_df, max_length):
    """Return the sorted pieces, asserting that they fill each sequence contiguously from offset 0."""
    pieces = pieces_df.toArrow().to_pylist()
    sequence_lengths = Counter()
    pieces.sort(key=lambda piece: (piece["sequence_id"], piece["offset"]))
    for piece in pieces:
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= max_length
    return pieces


@search_settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 12), st.sampled_from([0, 2, 9])),
        min_size=1,
        max_size=25,
    )
)
def test_optimal_cuts_minimize_total_cost(segments):
    costs = PackingCosts(length=12, short_sequence=3)
    positions = counts_to_offsets([size for size, _ in segments]).tolist()
    penalties = dict(zip(positions, [0, *(cost for _, cost in segments)]))

    def compute_cost(start, stop):
        return (stop - start + 3 if stop - start in (1, 2, 4, 8) else 12) + penalties[
            stop
        ]

    min_costs = {0: 0}
    for stop in positions[1:]:
        min_costs[stop] = min(
            min_costs[start] + compute_cost(start, stop)
            for start in min_costs
            if stop - start <= 12
        )
    cuts = find_optimal_cuts(
        np.array(positions), np.array([*penalties.values()]), costs
    ).tolist()
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= 12
    assert (
        sum(compute_cost(*span) for span in pairwise(cuts)) == min_costs[positions[-1]]
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_sequences_contain_all_document_tokens_in_order(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|> 'll",
        *(generate_text(n, n) for n in [*range(80), 20_000]),
    ]
    texts += [
        "".join(Random(n).choices("aZßÿÉ×µŁ\u0301's7 .,!?\n", k=900)) for n in range(20)
    ]
    rows = [(None, "no id"), *enumerate(texts), *[(999, generate_text(1, 30))] * 2]
    docs_df = make_documents(spark, rows[::-1])
    path = get_tokenizer_path(name)
    pieces = sort_and_check_pieces(
        pack_documents(docs_df, path, 2, PackingCosts(100), 20_000), 100
    )
    expected = reference_token_ids(path, [text for _, text in rows])
    assert (
        b"".join(piece["ids"] for piece in pieces) == np.concatenate(expected).tobytes()
    )
    doc_token_counts = [
        (piece["doc_id"], piece["doc_tokens"])
        for piece in pieces
        if piece["start"] == 0
    ]
    assert doc_token_counts == [
        (doc_id, len(ids)) for (doc_id, _), ids in zip(rows, expected)
    ]


def test_packing_is_independent_of_partitioning(spark):
    docs_df = make_documents(spark, [(n, generate_text(n, 3 * n)) for n in range(100)])
    expected = collect_rows(
        pack_documents(docs_df, get_tokenizer_path(), 2, shard_bytes=30_000)
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        result_df = pack_documents(
            docs_df.repartition(3), get_tokenizer_path(), 2, shard_bytes=30_000
        )
        assert collect_rows(result_df) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(make_documents(spark, []), get_tokenizer_path(), 2).collect()
        == []
    )


def test_sample_corpus_packs_densely_and_splits_at_sentence_boundaries(
    spark, sample_extract
):
    texts = read_sample_column(sample_extract, "documents", "text")
    token_ids_by_doc = dict(
        zip(texts, reference_token_ids(get_tokenizer_path(), texts.values()))
    )
    vocabulary = Tokenizer.from_file(get_tokenizer_path()).get_vocab()
    sentence_end_ids = {
        n
        for token, n in vocabulary.items()
        if token.endswith((".</w>", "!</w>", "?</w>"))
    }
    pieces = sort_and_check_pieces(packed_documents(spark, sample_extract), 4096)
    packed_counts = Counter()
    num_boundary_ends = 0
    for piece in pieces:
        token_ids = token_ids_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert (piece["start"], piece["ids_crc32"]) == (
            packed_counts[piece["doc_id"]],
            zlib.crc32(token_ids),
        )
        packed_counts[piece["doc_id"]] += piece["length"]
        num_boundary_ends += token_ids[-1] in {2, *sentence_end_ids}
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert packed_counts.total() > 0.99 * 4096 * len(
        {piece["sequence_id"] for piece in pieces}
    )
    assert num_boundary_ends > 0.99 * len(pieces)
