"""Test token alignment against a reference that runs both tokenizer libraries on full texts."""

from __future__ import annotations

import base64
import hashlib
import os
from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from musterbook.llm import (
    TokenizerPair,
    align_documents,
    alignment,
    count_links,
    tokenizer_pair,
)
from musterbook.llm.queries import (
    BYTE_TOKENIZER,
    PACKING_TOKENIZER,
    PIECE_MODEL,
    aligned_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_column,
)
from tests.support import CLUSTER_LIKE_SETTINGS, sort_rows, collect_rows, settings

FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x0b\x00\x1c\u0085    　﻿�",
    "a",
    "the",
    "'s",
    "'",
    "12",
    ".",
    "é",
    "«",
    "—",
    "да",
    "の",
    "🙂",
    "<s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
    "Ġ",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.load(
        get_tokenizer_path(BYTE_TOKENIZER), get_tokenizer_path(PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def by_bytes():
    """Return a byte-level reference aligner.

    Tokenizer A's token bytes come from the tiktoken rank file for the same vocabulary.
    """
    tokenizer_a = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    rank_lines = (
        Path(get_tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    )
    vocab_a = {
        int(rank): base64.b64decode(entry)
        for entry, rank in map(bytes.split, rank_lines)
    }
    vocab_b = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(n)
            else piece.replace("▁", " ").encode()
        )
        for n, piece in enumerate(map(tokenizer_b.id_to_piece, range(len(tokenizer_b))))
    ]

    def align_text(text):
        token_ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        tokens = [
            [vocab[n] for n in ids] for ids, vocab in zip(token_ids, (vocab_a, vocab_b))
        ]
        if not text or any(b"".join(seq) != f" {text}".encode() for seq in tokens):
            return ([], []), [], []
        byte_to_token = [
            [n for n, token in enumerate(seq) for _ in token] for seq in tokens
        ]
        links = [
            (token_ids[0][i], token_ids[1][j]) for i, j in set(zip(*byte_to_token))
        ]
        boundaries = sorted(
            set.intersection(*(set(accumulate(map(len, seq))) for seq in tokens))
        )
        groups = [
            [
                ids[indices[start] : indices[stop - 1] + 1]
                for ids, indices in zip(token_ids, byte_to_token)
            ]
            for start, stop in zip([0, *boundaries], boundaries)
        ]
        return (
            token_ids,
            links,
            ["|".join(",".join(map(str, seq)) for seq in g) for g in groups],
        )

    def compute_expected(rows, num_counted_rows=None):
        aligned = [align_text(text or "") for _, text in rows]
        counts = Counter(
            link for _, links, _ in aligned[:num_counted_rows] for link in set(links)
        )
        max_counts = {a_id: n for (a_id, _), n in reversed(counts.most_common())}
        results = []
        for (doc_id, _), (token_ids, links, groups) in zip(rows, aligned):
            sizes = map(len, (*token_ids, groups, links))
            num_best_links = sum(
                counts[link] == max_counts.get(link[0]) for link in links
            )
            results.append(
                (
                    doc_id,
                    *sizes,
                    num_best_links,
                    sum(counts[k] for k in links),
                    ";".join(groups),
                )
            )
        count_rows = [
            (*link, n, n == max_counts[link[0]]) for link, n in counts.items()
        ]
        return sort_rows(results), sorted(count_rows)

    return compute_expected


def generate_random_texts(count):
    rng = Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]


def test_alignment_matches_reference_on_edge_cases(spark, pair, by_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(3000),
        " ",
        "▁",
        "fine until ▁ comes",
        generate_text(0, 40_000, "bb"),
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(1, 50)),
        *[(1, generate_text(2, 50, "cc"))] * 2,
    ]
    actual = collect_rows(align_documents(make_documents(spark, rows), pair))
    assert actual == by_bytes(rows)[0]
    assert (texts.index("fine until ▁ comes"), 0, 0, 0, 0, 0, 0, "") in actual


def test_link_counts_match_reference_with_low_fan_in_and_small_lexicon(
    spark, pair, by_bytes, monkeypatch
):
    rows = list(
        enumerate([generate_text(n, 40) if n % 3 else "a hot text" for n in range(90)])
    )
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    monkeypatch.setattr(alignment, "_PAIRS_PER_FLUSH", 50)
    monkeypatch.setattr(tokenizer_pair, "LEXICON_BYTES", 2000)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        counts = count_links(make_documents(spark, rows).repartition(5), pair)
    expected = by_bytes(rows)[1]
    assert collect_rows(counts.table()) == expected and counts.size == len(expected)


@pytest.mark.parametrize("max_broadcast_pairs", [0, 10**6])
def test_alignment_uses_precomputed_link_counts(
    spark, pair, by_bytes, max_broadcast_pairs
):
    rows = [
        *enumerate([*generate_random_texts(100), *EDGE_CASE_TEXTS]),
        *[(None, generate_text(0, 99))] * 2,
    ]
    counts = count_links(make_documents(spark, rows[:40]), pair)
    actual_df = align_documents(
        make_documents(spark, rows), pair, counts, max_broadcast_pairs
    )
    assert collect_rows(actual_df) == by_bytes(rows, num_counted_rows=40)[0]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "▁")]])
def test_documents_without_tokens_have_zero_counts(spark, pair, rows):
    actual = collect_rows(align_documents(make_documents(spark, rows), pair))
    assert actual == [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.load(
            get_tokenizer_path(PACKING_TOKENIZER), get_tokenizer_path(PIECE_MODEL)
        )


def test_alignment_matches_reference_on_sample_corpus(spark, data_folder, by_bytes):
    sample_dir = f"{data_folder}/sf0.001"
    rows, _ = by_bytes(
        list(read_sample_column(sample_dir, "documents", "text").items())
    )
    expected = [
        (*row, text and hashlib.sha256(text.encode()).hexdigest())
        for *row, text in rows
    ]
    assert collect_rows(aligned_documents(spark, sample_dir)) == expected
