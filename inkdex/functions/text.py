"""Text analysis and ranking formulas as Spark column expressions.

Everything here builds ``Column`` objects, so analysis and scoring run inside
the JVM (whole-stage code generation) rather than in Python workers.

Analysis rules, applied to note fields and query operands alike:

1. A token is a maximal run of Unicode alphabetic or numeric characters, so
   underscores, hyphens, apostrophes and all punctuation split tokens.
2. Tokens are numbered from 0 in text order.
3. Tokens of ``MAX_TOKEN_BYTES`` UTF-8 bytes or more are dropped; their
   positions stay as gaps, so phrases cannot bridge them.
4. Each character is lowercased on its own (no context rules, no
   normalization, no stemming, no stop words).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for one token: a run of characters with the Unicode Alphabetic
# property or in general category N (numbers).
TOKEN_REGEX = r"[\p{IsAlphabetic}\p{N}]+"
# One token together with the separator text in front of it (group 1: the
# separator, group 2: the token); used to carry offsets for snippets. Each match
# begins where the last one ended and never backtracks, so a long run of
# punctuation at the end of a note costs one pass.
PIECE_REGEX = r"\G([^\p{IsAlphabetic}\p{N}]*+)([\p{IsAlphabetic}\p{N}]++)"

# Tokens this long in UTF-8 bytes, or longer, are not indexed.
MAX_TOKEN_BYTES = 40

# BM25 parameters (Robertson and Zaragoza, 2009).
K1 = 1.2
B = 0.75

# Text fields of a note, in schema order, and the raw key field.
TEXT_FIELDS = ("title", "body", "mtime", "section")
KEY_FIELD = "path"
DEFAULT_FIELD = "body"

# Characters whose per-character lowercase differs from Java's whole-string
# lowercasing: capital sigma (never the final form here) and capital I with
# dot above (a plain "i", not "i" plus a combining dot).
_CONTEXT_FREE_LOWER_FROM = "Σİ"
_CONTEXT_FREE_LOWER_TO = "σi"


def token_array(text: Column) -> Column:
    """All alphanumeric runs of ``text`` in order, before any filtering.

    NULL text yields an empty array so that NULL behaves as empty text.
    """
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(TOKEN_REGEX), 0),
        F.array().cast("array<string>"),
    )


def lower_term(raw: Column) -> Column:
    """Lowercase each character on its own, as the analyser does."""
    return F.lower(F.translate(raw, _CONTEXT_FREE_LOWER_FROM, _CONTEXT_FREE_LOWER_TO))


def is_kept(raw: Column, max_bytes: int = MAX_TOKEN_BYTES) -> Column:
    """True for a token short enough to be indexed."""
    return F.octet_length(raw) < F.lit(max_bytes)


def analysed_terms(text: Column, max_bytes: int = MAX_TOKEN_BYTES) -> Column:
    """Array of ``struct(pos, term)`` for the kept tokens of ``text``.

    Positions count every run, so dropped tokens leave gaps.
    """
    runs = token_array(text)
    indexed = F.transform(runs, lambda r, i: F.struct(i.alias("pos"), r.alias("raw")))
    kept = F.filter(indexed, lambda s: is_kept(s["raw"], max_bytes))
    return F.transform(
        kept, lambda s: F.struct(s["pos"].alias("pos"), lower_term(s["raw"]).alias("term"))
    )


def kept_token_count(text: Column, max_bytes: int = MAX_TOKEN_BYTES) -> Column:
    """Number of kept tokens in ``text`` (0 for NULL or empty)."""
    return F.size(F.filter(token_array(text), lambda r: is_kept(r, max_bytes))).cast("bigint")


def quantize_length(dl: Column) -> Column:
    """Field length as the ranking function sees it.

    Lengths below 40 are exact. Longer ones keep 24 plus ``dl - 24`` rounded
    down to its four most significant bits, a lossy one-byte norm.
    """
    x = (dl - F.lit(24)).cast("bigint")
    # Index of the highest set bit, computed exactly from the binary string.
    shift = F.length(F.bin(x)) - F.lit(4)
    truncated = F.call_function("shiftleft", F.call_function("shiftright", x, shift), shift)
    return F.when(dl < F.lit(40), dl.cast("bigint")).otherwise(F.lit(24) + truncated).cast("bigint")


def idf(n_docs: Column, df: Column) -> Column:
    """Non-negative BM25 inverse document frequency."""
    n = n_docs.cast("double")
    d = df.cast("double")
    return F.log(F.lit(1.0) + (n - d + F.lit(0.5)) / (d + F.lit(0.5)))


def bm25(tf: Column, idf_value: Column, dl_q: Column, avgdl: Column,
         k1: float = K1, b: float = B) -> Column:
    """BM25 term weight for one field of one note."""
    tfd = tf.cast("double")
    norm = k1 * (1.0 - b + b * dl_q.cast("double") / avgdl.cast("double"))
    return idf_value * (k1 + 1.0) * tfd / (tfd + norm)


def rank_score(score: Column) -> Column:
    """Score as used for ordering: rounded to six decimals."""
    return F.round(score, 6)


def valid_utf8(content: Column) -> Column:
    """True when the binary ``content`` is well-formed UTF-8."""
    return F.is_valid_utf8(content.cast("string"))
