"""Detect secrets and link credential parts that are only sensitive in combination. Uses built-in functions only.

Strong matches are always reported. Weak matches (a user name, an address, a random-looking string) are reported
only if an interval join finds a complementary part nearby in the same scope. A secret complements an identifier
or an endpoint, and vice versa. Scopes are delimited by blank lines, `[section]` lines and `---` lines.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from billfold.llm.frames import with_working_columns, restore_columns
from billfold.operators.relations import join_skew_aware
from billfold.session import materialize


class CredentialPattern(NamedTuple):
    """A detection rule: leftmost non-overlapping matches of `pattern`, kept only if they also match `check`."""

    name: str
    role: str
    pattern: str
    check: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"

STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}({_VALUE_CHAR_PATTERN}+)",
        rf"^\w+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{6}}",
    ),
    CredentialPattern("access", "identifier", "AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", "secret", "[0-9a-f]{24,}"),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:client|app|key|account)_?(?:id|sid|name)){_ASSIGNMENT_PATTERN}[\w@.-]{{3,}}",
    ),
    CredentialPattern(
        "passphrase",
        "secret",
        rf"""(?i)(?<![a-z])(?:pass(?:phrase)?|pwd|pin|auth|(?:account|access)?key){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
    ),
    CredentialPattern(
        "opaque",
        "secret",
        r"(?<![\w+/-])[\w+/-]{30,}+={0,2}",
        "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialPattern(
        "endpoint",
        "endpoint",
        r"(?i)(?<![a-z])(?:(?:https?|s?ftp|s3a?|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|smtps?)://"
        rf"""|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN})[^\s"'<>,;]{{3,}}""",
    ),
)
_SCOPE_BREAK = CredentialPattern(
    "break", "break", r"\n[\x20\t\r]*+(?:\[[^\]\n]*+\]|-{3,}+)?[\x20\t\r]*+(?=\n)"
)
_ALL_PATTERNS = (*STRONG_PATTERNS, *WEAK_PATTERNS, _SCOPE_BREAK)
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def find_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end) sorted by start, then by pattern declaration order.

    Each span covers a full match, as zero-based, end-exclusive code point offsets. Parts are linked if they do not
    overlap and are at most `reach` characters apart. Null texts and texts without findings get an empty array.
    Null and duplicate ids are supported because documents are keyed by both id and text. Linking shuffles only the
    match positions and never materializes the pairs.
    """
    df = with_working_columns(
        docs,
        document=struct("doc_id", xxhash64("text").alias("digest")),
        text=col("text"),
    )
    parts_df = materialize(_extract_candidate_parts(df))
    reported_df = parts_df.where(_is_kind_in(STRONG_PATTERNS)).unionByName(
        _find_paired_weak_parts(parts_df, reach), allowMissingColumns=True
    )
    kind_names = lit([kind.name for kind in _ALL_PATTERNS])
    spans = transform(
        sort_array(collect_set(struct("start", "kind", "end"))),
        lambda span: struct(get(kind_names, span["kind"]), span["start"], span["end"]),
    )
    secrets_df = reported_df.groupBy("document").agg(
        spans.cast(_SPANS_SCHEMA).alias("secrets")
    )
    joined_df = join_skew_aware(df, secrets_df, "document", "left")
    return restore_columns(
        joined_df.withColumn(
            "secrets", coalesce("secrets", array().cast(_SPANS_SCHEMA))
        ),
        docs,
        "secrets",
    )


def _is_kind_in(kinds: Sequence[CredentialPattern]) -> Column:
    return col("kind").isin([_ALL_PATTERNS.index(kind) for kind in kinds])


def _find_matches(kind: CredentialPattern) -> Column:
    """Return an array of matches, each with its length and its end offset relative to the previous match's end."""
    matches = regexp_extract_all("text", lit(kind.pattern), 0)
    pairs = arrays_zip(split("text", kind.pattern).alias("gap"), matches.alias("match"))
    return transform(
        F.filter(
            when(col("text").rlike(kind.pattern), pairs).otherwise(array()),
            lambda pair: pair["match"].isNotNull(),
        ),
        lambda pair, index: struct(
            lit(_ALL_PATTERNS.index(kind)).alias("kind"),
            index.alias("place"),
            length(pair["match"]).alias("length"),
            (length(pair["gap"]) + length(pair["match"])).alias("step"),
            pair["match"].rlike(kind.check).alias("passes"),
        ),
    )


def _extract_candidate_parts(df: DataFrame) -> DataFrame:
    """Return one row per candidate credential part, with its offsets and scope index."""
    # Only weak matches need scope breaks. The single-element array lets us compute them once and use them twice.
    weak_and_breaks = transform(
        array(concat(*map(_find_matches, WEAK_PATTERNS))),
        lambda weak: when(
            size(weak) > 0, concat(weak, _find_matches(_SCOPE_BREAK))
        ).otherwise(weak),
    )[0]
    matches_df = df.select(
        "document",
        inline(concat(*map(_find_matches, STRONG_PATTERNS), weak_and_breaks)),
    ).distinct()
    end = F.sum("step").over(Window.partitionBy("document", "kind").orderBy("place"))
    spans_df = (
        matches_df.repartition("document")
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
    )
    is_break = _is_kind_in([_SCOPE_BREAK])
    scope = count_if(is_break).over(Window.partitionBy("document").orderBy("start"))
    is_secret = _is_kind_in([kind for kind in _ALL_PATTERNS if kind.role == "secret"])
    scoped_df = spans_df.withColumns({"scope": scope, "is_secret": is_secret}).where(
        col("passes") & ~is_break
    )
    return scoped_df.select("document", "scope", "kind", "is_secret", "start", "end")


def _find_paired_weak_parts(parts_df: DataFrame, reach: int) -> DataFrame:
    """Return the weak parts with a complementary part within `reach` characters. May contain duplicates.

    The interval join is keyed on bins of about `reach` characters, so each bin holds only a few parts.
    """

    def explode_bins(margin: int) -> Column:
        first_bin = (col("start") - margin) / (reach + 1)
        last_bin = (col("end") + margin) / (reach + 1)
        return explode(sequence(floor(first_bin), floor(last_bin)))

    weak_df = (
        parts_df.where(_is_kind_in(WEAK_PATTERNS))
        .withColumn("stretch", explode_bins(reach))
        .alias("weak")
    )
    other_df = parts_df.withColumn("stretch", explode_bins(0)).alias("other")
    gap = greatest(
        col("other.start") - col("weak.end"), col("weak.start") - col("other.end")
    )
    key_conditions = [
        col(f"weak.{name}") == col(f"other.{name}")
        for name in ("document", "scope", "stretch")
    ]
    is_complementary = col("weak.is_secret") != col("other.is_secret")
    return weak_df.join(
        other_df,
        [*key_conditions, is_complementary, gap.between(0, reach)],
        "left_semi",
    )
