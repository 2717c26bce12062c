"""Tests for succinct data structures, the FM-index and the perfect hash against naive references."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from musterbook.llm.fm_index import FMIndex
from musterbook.llm.perfect_hash import PerfectHash
from musterbook.llm.succinct import (
    PrefixIntervals,
    RankedBits,
    WaveletTree,
    compute_range_minima,
)
from musterbook.llm.texts import counts_to_offsets

TEXTS = st.lists(st.lists(st.integers(0, 3), max_size=40), min_size=1, max_size=5)
KEYS = st.lists(st.integers(-(2**63), 2**63 - 1), max_size=200)

no_deadline = settings(deadline=None)


def flatten_texts(texts):
    return np.array(sum(texts, []), np.int32), counts_to_offsets(
        [len(text) for text in texts]
    )


@no_deadline
@given(st.lists(st.booleans(), max_size=200))
def test_bit_rank_counts_ones_before_each_position(bits):
    ranked_bits = RankedBits.of(np.array(bits, bool))
    positions = np.arange(len(bits) + 1)
    assert ranked_bits.get(positions[:-1]).tolist() == bits
    assert ranked_bits.rank(positions).tolist() == [
        sum(bits[:pos]) for pos in positions
    ]


@no_deadline
@given(st.lists(st.integers(0, 12), min_size=1, max_size=150))
def test_wavelet_tree_rank_counts_symbols_before_each_position(symbols):
    tree = WaveletTree(np.array(symbols))
    alphabet = np.arange(max(symbols) + 1)
    positions = np.arange(len(symbols) + 1)
    ranks = tree.rank(alphabet, np.repeat(positions[:, None], len(alphabet), axis=1))
    assert ranks.tolist() == [
        [symbols[:pos].count(s) for s in alphabet] for pos in positions
    ]


def test_wavelet_tree_bits_per_symbol_is_below_entropy_plus_one():
    symbols = np.minimum(np.random.default_rng(0).zipf(1.5, 100_000), 60_000)
    frequencies = np.unique(symbols, return_counts=True)[1] / len(symbols)
    assert (
        WaveletTree(symbols).bits / len(symbols)
        < 1 - frequencies @ np.log2(frequencies)
        < 8
    )


@no_deadline
@given(st.lists(st.integers(0, 4), min_size=1, max_size=70))
def test_prefix_intervals_and_range_minima_match_linear_scan(lcp_values):
    lcp = np.array([-1, *lcp_values, -1])
    positions = np.arange(1, len(lcp_values) + 1)
    starts, stops = PrefixIntervals(lcp).around(positions)
    for pos, start, stop in zip(positions, starts, stops):
        smaller = np.flatnonzero(lcp < lcp[pos])
        assert (start, stop) == (
            smaller[smaller < pos].max(),
            smaller[smaller > pos].min(),
        )
    starts, stops = np.triu_indices(len(lcp) + 1, 1)
    expected = [lcp[start:stop].min() for start, stop in zip(starts, stops)]
    assert compute_range_minima(lcp, starts, stops).tolist() == expected


@no_deadline
@given(TEXTS, TEXTS, st.integers(1, 3))
def test_matching_statistics_return_longest_match_lengths(corpus, queries, min_count):
    def longest_match_length(suffix):
        matches = [text[n:] for text in corpus for n in range(len(text))]
        for length, symbol in enumerate(suffix):
            matches = [
                match for match in matches if match[length : length + 1] == [symbol]
            ]
            if len(matches) < min_count:
                return length
        return len(suffix)

    queries = [*queries, *corpus, [9, *corpus[0], 9]]
    actual = FMIndex(*flatten_texts(corpus)).matching_statistics(
        *flatten_texts(queries), min_count
    )
    assert actual.tolist() == [
        longest_match_length(text[n:]) for text in queries for n in range(len(text))
    ]


@pytest.mark.parametrize("min_length", [0, 1, 4, 9])
@pytest.mark.parametrize("min_count", [1, 2, 3])
def test_duplicated_texts_count_twice_and_short_matches_are_zeroed(
    min_count, min_length
):
    rng = np.random.default_rng(min_length)
    texts = [rng.integers(3, size=rng.integers(25)).tolist() for _ in range(60)]
    is_duplicated = np.arange(len(texts)) % 4 == 0
    unfiltered = FMIndex(*flatten_texts(texts + texts[::4])).matching_statistics(
        *flatten_texts(texts), min_count
    )
    actual = FMIndex(*flatten_texts(texts), is_duplicated).matching_statistics(
        *flatten_texts(texts), min_count, min_length
    )
    assert actual.tolist() == np.where(unfiltered >= min_length, unfiltered, 0).tolist()


@no_deadline
@given(KEYS, KEYS)
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys, other_keys):
    perfect_hash = PerfectHash.build(np.array(keys, np.int64))
    distinct_keys = np.array(sorted(set(keys)), np.int64)
    assert sorted(perfect_hash.slots(distinct_keys)) == list(range(len(distinct_keys)))
    assert (
        perfect_hash.keys[perfect_hash.slots(distinct_keys)].tolist()
        == distinct_keys.tolist()
    )
    assert set(
        perfect_hash.slots(np.array(list(set(other_keys) - set(keys)), np.int64))
    ) <= {-1}


def test_perfect_hash_uses_few_bits_per_key():
    assert PerfectHash.build(np.arange(100_000) << 20).widths.sum() < 3.5 * 100_000
