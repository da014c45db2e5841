"""Public tokenizer files, read once on the driver and sent to executors as bytes."""

import base64
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"
# The published pre-tokenization regex for byte-level BPE rank files.
RANK_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MARKED_WORD = re.compile(f"{SPACE_MARK}*+[^{SPACE_MARK}]+|{SPACE_MARK}+")
# tiktoken's regex engine overflows on whitespace runs much longer than this.
_LONG_WHITESPACE = re.compile(r"(\s{1024})")


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class PieceVocabulary:
    """A vocabulary loaded from a SentencePiece `.model` file."""

    def __init__(self, path: str | Path) -> None:
        self._file = Path(path).read_bytes()

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._file)

    @cached_property
    def scores(self) -> dict[str, float]:
        """The score of each piece, excluding control, unknown, unused and byte tokens."""
        model = self._processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_tokens = (
            token
            for token in range(len(model))
            if not any(check(token) for check in special_checks)
        )
        return {
            model.id_to_piece(token): model.get_score(token) for token in regular_tokens
        }

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """A mask over token IDs marking the byte-fallback tokens used for out-of-vocabulary characters."""
        return np.array(self._processor.is_byte(list(range(len(self._processor)))))

    @cached_property
    def _words_are_independent(self) -> bool:
        return SPACE_MARK in self.scores and not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.scores
        )

    def words(self, text: str) -> list[str]:
        """Normalise the text and split it before each run of spaces, unless a piece could span a word boundary."""
        normalised = self._processor.normalize(text)
        return (
            _MARKED_WORD.findall(normalised)
            if self._words_are_independent
            else [normalised]
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode the text as token IDs."""
        return np.array(self._processor.encode(text), np.uint32)


class RankVocabulary:
    """A byte-level BPE vocabulary loaded from a `.tiktoken` file, with one base64 token and its rank per line."""

    def __init__(self, path: str | Path) -> None:
        self._file = Path(path).read_bytes()

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._file.splitlines())
        }

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=RANK_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """A mask over token IDs marking the tokens that contain a partial UTF-8 character."""
        mask = np.zeros(max(self._ranks.values()) + 1, bool)
        mask[list(self._ranks.values())] = [
            token.decode(errors="ignore").encode() != token for token in self._ranks
        ]
        return mask

    def encode(self, text: str) -> np.ndarray:
        """Encode the text as token IDs. Long whitespace runs are encoded in chunks of 1,024 characters."""
        chunks = _LONG_WHITESPACE.split(text)
        return np.concatenate(
            [
                self._encoding.encode_to_numpy(chunk, disallowed_special=())
                for chunk in chunks
            ]
        )


def load_vocabulary(path: str | Path) -> PieceVocabulary | RankVocabulary:
    """Load a vocabulary, inferring its format from the file extension."""
    loaders = {".model": PieceVocabulary, ".tiktoken": RankVocabulary}
    if Path(path).suffix not in loaders:
        raise ValueError(
            f"{path} is neither a SentencePiece .model nor a .tiktoken file."
        )
    return loaders[Path(path).suffix](path)
