"""Token counts under a unigram vocabulary, by a Viterbi search that never builds the tokens.

An Aho-Corasick automaton lists every piece that occurs in a word, in order of end position. For each position the
search keeps only the best score and the number of pieces on that path, so nothing is traced back.
"""

import heapq
import math
from collections.abc import Mapping
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from billfold.llm.frames import make_text_udf, with_struct_fields
from billfold.llm.vocabularies import PieceVocabulary

# Unigram tokenizers score a character without a piece this far below their worst piece.
UNKNOWN_PENALTY = 10.0

_CACHED_WORDS = 2**18
# In a script without spaces a word is a whole paragraph, which would fill the memory and never come again.
_LONGEST_CACHED_WORD = 32


class UnigramCounter:
    """Counts the pieces of the best segmentation, with the rules of a unigram tokenizer.

    - Scores add up in double precision. Of equally good paths to a position, the one whose last piece is longest wins.
    - A character without a piece of its own may be passed as unknown, which is tried last.
    - An unknown character counts as its UTF-8 bytes with `byte_fallback`; without, a run of them counts once.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._byte_fallback = byte_fallback
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown = (1, min(scores.values()) - UNKNOWN_PENALTY)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

    def count(self, word: str) -> int:
        """The number of pieces of a normalised word."""
        edges = self._automaton.iter(word)
        unknown = self._unknown
        if not self._alphabet.issuperset(word):
            gaps = (
                (last, unknown)
                for last, char in enumerate(word)
                if char not in self._alphabet
            )
            edges = heapq.merge(edges, gaps, key=itemgetter(0))
        best = [0.0] + [-math.inf] * len(word)
        pieces = [0] * (len(word) + 1)
        unknown_end = None
        for last, edge in edges:
            length, score = edge
            end = last + 1
            score += best[end - length]
            if score > best[end]:
                best[end] = score
                if edge is not unknown:
                    pieces[end] = pieces[end - length] + 1
                else:
                    added = (
                        len(word[last].encode())
                        if self._byte_fallback
                        else int(unknown_end != last)
                    )
                    pieces[end], unknown_end = pieces[last] + added, end
        return pieces[-1]


class WordCountCache(dict[str, int]):
    """Counts a word when it is first looked up. Only short words are remembered, and only so many at a time."""

    def __init__(self, counter: UnigramCounter, capacity: int = _CACHED_WORDS) -> None:
        super().__init__()
        self._counter, self._capacity = counter, capacity

    def __missing__(self, word: str) -> int:
        pieces = self._counter.count(word)
        if len(word) <= _LONGEST_CACHED_WORD:
            if len(self) == self._capacity:
                self.clear()
            self[word] = pieces
        return pieces


class _TextCounter:
    """Counts whole texts. The automaton and the cache of frequent words are made inside the task."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self._vocabulary = vocabulary

    @cached_property
    def _word_counts(self) -> WordCountCache:
        return WordCountCache(
            UnigramCounter(self._vocabulary.scores, self._vocabulary.is_fallback.any())
        )

    def __call__(self, texts: list[str]) -> dict[str, list[int]]:
        count_word = self._word_counts.__getitem__
        return {
            "n_tokens": [
                sum(map(count_word, self._vocabulary.words(text))) for text in texts
            ]
        }


def count_tokens(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Add `n_tokens`, the pieces of each text under a SentencePiece model's vocabulary, without start or end marks.

    The model's pieces and scores are read as a unigram vocabulary, whichever algorithm they were made for. For a BPE
    model the count therefore differs from that of its merges. Null and empty texts have 0 tokens, and ties follow
    `UnigramCounter`. Nothing is shuffled.
    """
    count = make_text_udf(_TextCounter(PieceVocabulary(model_path)), "n_tokens bigint")
    return with_struct_fields(docs, count(col("text")))
