"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are tokenized into words by lowercasing A-Z and treating every non-alphanumeric ASCII character as a
separator. The automaton indexes every word n-gram of every benchmark question and answer, so a single pass over a
document finds all matches, which are then mapped back to offsets in the original text.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import chain, count, repeat, zip_longest

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from billfold.llm.automaton import UNKNOWN_WORD, WordAutomaton
from billfold.llm.frames import with_working_columns, restore_columns, make_text_udf
from billfold.llm.texts import positions_in_runs, run_offsets
from billfold.operators.relations import join_skew_aware, union_all
from billfold.session import materialize

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Default number of bytes of benchmark text per automaton.
AUTOMATON_BYTES = 8 * 2**20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_OUTPUT_COLUMNS = ("n_words", "n_hit", "items", "passages")
_FINDINGS_SCHEMA = """
    n_words bigint, n_hit bigint, items array<string>,
    passages array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `items` and `passages`, describing each document's overlap with the benchmark.

    `benchmark` must have `item_id` and `text_columns`, such as a question and an answer. Every n-gram of `window`
    words is searched for; shorter texts must match in full. `n_hit` counts the words covered by any match, `items`
    holds the sorted ids of the matched items as strings, and `passages` holds the maximal spans of matched words, as
    zero-based, end-exclusive word and code point offsets into the original text.

    Null texts and texts without words never match. Benchmark rows with the same id are treated as one item. Items
    with a null id still match but are omitted from `items`.

    The corpus is scanned once, without a shuffle. An automaton uses about 3 * `window` times its text size in memory
    per worker, so a benchmark larger than `automaton_bytes` is sharded across several, with identical results. Each
    additional shard rescans the corpus and materializes only its matches, which are joined back in a single join.
    """
    df = _with_findings(docs, benchmark, text_columns, window, automaton_bytes)
    return restore_columns(df.select("*", "findings.*"), docs, *_OUTPUT_COLUMNS)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, in which `find_contamination` finds no match."""
    df = _with_findings(docs, benchmark, text_columns, window, automaton_bytes)
    return restore_columns(df.where(col("findings.n_hit") == 0), docs)


def _with_findings(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str],
    window: int,
    automaton_bytes: int,
) -> DataFrame:
    texts = array(*(col(name).cast("binary") for name in text_columns))
    items = benchmark.select(
        col("item_id").cast("string"), explode(texts).alias("text")
    ).dropna(subset="text")
    total_bytes = items.agg(F.sum(length("text"))).first()[0] or 0
    num_shards = total_bytes // automaton_bytes + 1
    *extra_shards, last_shard = (
        items.where(pmod(xxhash64("item_id", "text"), num_shards) == i)
        for i in range(num_shards)
    )
    df, prior_findings = (
        with_working_columns(docs, text=col("text"), digest=unhex(sha2("text", 256))),
        [],
    )
    if extra_shards:
        matches_df = union_all(
            materialize(_find_benchmark_matches(df, shard, window))
            for shard in extra_shards
        )
        findings_df = matches_df.groupBy("digest").agg(
            collect_list("findings").alias("elsewhere")
        )
        df, prior_findings = join_skew_aware(
            df, materialize(findings_df), "digest", "left"
        ), [col("elsewhere")]
    return df.withColumn(
        "findings", _make_scan_udf(last_shard, window)(col("text"), *prior_findings)
    )


def _find_benchmark_matches(df: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return the findings for each distinct text that matches any of `items`."""
    scanned_df = df.select(
        "digest", _make_scan_udf(items, window)(col("text")).alias("findings")
    )
    return scanned_df.where(col("findings.n_hit") > 0).distinct()


def _make_scan_udf(items: DataFrame, window: int) -> Callable[..., Column]:
    """Wrap `_NgramIndex.scan` in a UDF. The caller must ensure `items` is small enough to collect and broadcast."""
    items_broadcast = items.sparkSession.sparkContext.broadcast(
        {"items": list(map(tuple, items.distinct().collect()))}
    )

    def scan(*columns: list) -> dict[str, list]:
        # Workers reuse broadcast values across tasks, so each worker builds the automaton only once.
        if "windows" not in (cache := items_broadcast.value):
            cache["windows"] = _NgramIndex(cache["items"], window)
        return cache["windows"].scan(*columns)

    return make_text_udf(scan, _FINDINGS_SCHEMA)


def _tokenize(encoded: bytes) -> list[bytes]:
    return encoded.translate(_NORMALIZATION_TABLE).split()


class _NgramIndex:
    """An automaton over benchmark word n-grams, with a mapping from each n-gram to the items that contain it."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int) -> None:
        word_to_id = defaultdict(count(UNKNOWN_WORD + 1).__next__)
        word_ids = [[word_to_id[word] for word in _tokenize(text)] for _, text in items]
        lengths = np.array([len(ids) for ids in word_ids], np.int64)
        ngram_counts = np.maximum(lengths - window + 1, lengths > 0)
        item_idx = np.repeat(np.arange(len(items)), ngram_counts)
        starts = run_offsets(lengths)[item_idx] + positions_in_runs(ngram_counts)
        widths = np.minimum(lengths, window)[item_idx]
        self._automaton = WordAutomaton(
            np.fromiter(chain.from_iterable(word_ids), np.int64), starts, widths
        )
        self._numbers = dict(word_to_id)
        order = self._automaton.accepting.argsort()
        self._states = self._automaton.accepting[order]
        self._item_ids = np.array([item_id for item_id, _ in items], object)[
            item_idx[order]
        ]

    def scan(
        self, texts: list[str], prior_findings: Sequence[list[dict] | None] = ()
    ) -> dict[str, list]:
        """Return the findings for each text, merged with its `prior_findings` from other benchmark shards."""
        tokenized = [_tokenize(text.encode()) for text in texts]
        # Append an empty sentinel word to each text so that matches cannot cross text boundaries.
        all_words = chain.from_iterable(words + [b""] for words in tokenized)
        word_ids = np.fromiter(
            map(self._numbers.get, all_words, repeat(UNKNOWN_WORD)), np.int64
        )
        starts, ends, states = self._automaton.matches(word_ids)
        offsets = np.cumulative_sum(
            [len(words) + 1 for words in tokenized], include_initial=True
        )
        bounds = ends.searchsorted(offsets, "right").tolist()

        findings = []
        for i, (text, shard_findings) in enumerate(zip_longest(texts, prior_findings)):
            match_slice = slice(bounds[i], bounds[i + 1])
            word_spans = []
            item_ids = set()
            if match_slice.start < match_slice.stop:
                word_spans = (
                    np.column_stack([starts[match_slice], ends[match_slice]])
                    - offsets[i]
                ).tolist()
                item_ids = self._items_of(np.unique(states[match_slice]))
            for finding in shard_findings or ():
                word_spans += [
                    [passage["first_word"], passage["end_word"]]
                    for passage in finding["passages"]
                ]
                item_ids.update(finding["items"])
            passages = _merge_passages(text, word_spans)
            n_hit = sum(
                passage["end_word"] - passage["first_word"] for passage in passages
            )
            findings.append((len(tokenized[i]), n_hit, sorted(item_ids), passages))
        return dict(
            zip(_OUTPUT_COLUMNS, map(list, zip(*findings, strict=True)), strict=True)
        )

    def _items_of(self, states: np.ndarray) -> set[str]:
        starts = self._states.searchsorted(states)
        counts = self._states.searchsorted(states, "right") - starts
        return set(
            self._item_ids[np.repeat(starts, counts) + positions_in_runs(counts)]
        ) - {None}


def _merge_passages(text: str, word_spans: list[list[int]]) -> list[dict]:
    """Merge overlapping or adjacent word spans and map them to character offsets in the original text."""
    merged = []
    for start, end in sorted(word_spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    char_spans = [word.span() for word in WORD.finditer(text)] if merged else []
    return [
        {
            "first_word": start,
            "end_word": end,
            "start": char_spans[start][0],
            "end": char_spans[end - 1][1],
        }
        for start, end in merged
    ]
