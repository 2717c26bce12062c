"""Prepare text corpora for language-model training: filtering, deduplication and tokenization."""

import sys

from pyspark import cloudpickle

from musterbook.llm.alignment import LinkCounts, align_documents, count_links
from musterbook.llm.divergence import Smoothing, source_divergence
from musterbook.llm.language import LanguageIdentifier, fit_language_identifier
from musterbook.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from musterbook.llm.neighbours import nearest_neighbours
from musterbook.llm.packing import PackingCosts, pack_documents
from musterbook.llm.pieces import PieceModel
from musterbook.llm.quality import QualityModel, QualityThresholds, fit_quality_model
from musterbook.llm.repeats import find_repeats, remove_repeats
from musterbook.llm.substrings import find_repeated_words, remove_repeated_words
from musterbook.llm.suffix_index import SuffixIndex
from musterbook.llm.tokenizer_pair import TokenizerPair
from musterbook.llm.toxicity import Schedule, ToxicityModel, fit_toxicity_model
from musterbook.llm.urls import UrlRule, host_reputation, judge_urls
from musterbook.llm.warc import WarcLayout, read_manifest, read_warc, write_warc

# Serialize task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "LanguageIdentifier",
    "LinkCounts",
    "PackingCosts",
    "PieceModel",
    "QualityModel",
    "QualityThresholds",
    "Schedule",
    "Similarity",
    "Smoothing",
    "SuffixIndex",
    "TokenizerPair",
    "ToxicityModel",
    "UrlRule",
    "WarcLayout",
    "align_documents",
    "count_links",
    "drop_near_duplicates",
    "find_near_duplicates",
    "find_repeated_words",
    "find_repeats",
    "fit_language_identifier",
    "fit_quality_model",
    "fit_toxicity_model",
    "host_reputation",
    "judge_urls",
    "nearest_neighbours",
    "pack_documents",
    "read_manifest",
    "read_warc",
    "remove_repeated_words",
    "remove_repeats",
    "source_divergence",
    "write_warc",
]
