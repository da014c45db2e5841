"""Builders for small test corpora. All languages, texts and insults are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.building import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka lo mi tu ra ne so pi va hu".split(),
    "bb": "sch ung ich ber tz ein pf ach ver ü".split(),
    "cc": "жи ло ста ве ру ни дом ча пе ой".split(),
}
# Names of the operators' internal columns, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"_0 _1 order lane offset base total hash keys node label root place id name fields findings".split(),
    *"document kind start end quota ends bytes weak by_lang".split(),
    "with.dot",
    "with space",
)


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate random words in one language, deterministically for a given seed."""
    rng = random.Random(f"{seed}/{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def create_documents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows).coalesce(2)


def create_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return create_documents_df(
        spark, (make_document(doc_id, text) for doc_id, text in enumerate(texts))
    )


def get_column_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of `column`, ordered by `doc_id`."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def add_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose values are their own names, plus a map column, which Spark cannot compare or hash."""
    extra_columns = (
        lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
    )
    return docs.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags"))


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "123 ... !!!",
    "\x00\xa0\N{ZERO WIDTH NO-BREAK SPACE} 😀 İ ß e\N{COMBINING ACUTE ACCENT}",
    "a" * 20_000,
    generate_text("long", 60_000),
)
EDGE_CASE_ROWS = (
    *(make_document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    make_document(None, None, None, None),
    make_document(None, generate_text("no id", 40)),
    make_document(-(2**63), generate_text("no tags", 40), None, None),
    *[make_document(100, generate_text("repeated row", 40))] * 3,
    make_document(100, generate_text("repeated id", 40)),
)
