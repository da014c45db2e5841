"""Language-agnostic text statistics: character, word and line counts and ratios."""

import unicodedata
from collections.abc import Callable
from functools import cached_property

import numpy as np

from billfold.llm.texts import WHITE_SPACE, Characters, count_elements, splitmix64

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_CHARACTER_CLASSES: dict[str, Callable[[str], bool]] = {
    "letter": str.isalpha,
    "upper_case": str.isupper,
    "digit": str.isdigit,
    "symbol": lambda char: char in SYMBOLS or unicodedata.category(char)[0] == "S",
    "punctuation": lambda char: unicodedata.category(char)[0] == "P",
    "full_stop": lambda char: char in ".。",
    "comma": lambda char: char in ",，、",
    "exclamation": lambda char: char in "!?",
    "unprintable": lambda char: char == "\N{REPLACEMENT CHARACTER}"
    or not (char.isprintable() or char.isspace()),
}


class TextStatistics:
    """Statistics for a batch of texts, as arrays with one value per text. Words are split on ASCII whitespace."""

    def __init__(self, texts: list[str]) -> None:
        self._texts = texts
        self.characters = Characters(texts)
        self.words = self.characters.words()

    @cached_property
    def _line_counts(self) -> np.ndarray:
        """The total and distinct number of non-blank lines in each text."""
        non_blank_lines = (
            [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
            for text in self._texts
        )
        return np.array([(len(lines), len(set(lines))) for lines in non_blank_lines]).T

    def _repeated_words(self) -> np.ndarray:
        starts, hashes = self.words.windows(REPEAT_WINDOW)
        keys = hashes ^ splitmix64(self.words.owner[starts])
        _, inverse, occurrences = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        is_repeated = np.zeros(len(self.words.owner), bool)
        is_repeated[
            starts[occurrences[inverse] > 1, np.newaxis] + np.arange(REPEAT_WINDOW)
        ] = True
        return self.words.totals(is_repeated)

    def counts(self) -> dict[str, np.ndarray]:
        """Count words, word characters, symbols, duplicate lines and words in repeated n-grams for each text."""
        n_lines, n_distinct_lines = self._line_counts
        return {
            "n_words": self.words.counts,
            "word_chars": self.words.totals(self.words.lengths),
            "n_symbols": self.characters.totals(
                self.characters.map(lambda char: char in SYMBOLS)
            ),
            "n_dup_lines": n_lines - n_distinct_lines,
            "n_repeat_words": self._repeated_words(),
        }

    def features(self) -> dict[str, np.ndarray]:
        """Return classifier features. All values are finite: a ratio with a zero denominator is 0."""
        characters = self.characters
        words = self.words
        counts = self.counts()
        n_chars, n_words, n_lines = np.maximum(
            [characters.lengths, words.counts, self._line_counts[0]], 1
        )
        bags = count_elements(len(n_words), words.owner, words.hashes)
        return {
            "characters": characters.lengths,
            "words": words.counts,
            "word_length": counts["word_chars"] / n_words,
            "words_per_line": words.counts / n_lines,
            "visible_share": counts["word_chars"] / n_chars,
            "short_word_share": words.totals(words.lengths <= 3) / n_words,
            "long_word_share": words.totals(words.lengths >= 20) / n_words,
            "distinct_word_share": bags.totals() / n_words,
            "word_concentration": bags.totals(bags.weights**2) / n_words**2,
            "word_entropy": bags.entropy(),
            "repeated_word_share": counts["n_repeat_words"] / n_words,
            "repeated_line_share": counts["n_dup_lines"] / n_lines,
            **{
                f"{name}_share": characters.totals(characters.map(predicate)) / n_chars
                for name, predicate in _CHARACTER_CLASSES.items()
            },
        }
