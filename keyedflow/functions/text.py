"""Text columns: UTF-8 decoding with replacement and the word tokenizer.

All functions return Spark ``Column`` expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character is an ASCII letter, digit or underscore; in Java regular
# expressions (which Spark uses) \w and \W mean exactly that class and its complement.
WORD_CHAR = r"\w"
SEPARATOR_RUN = r"\W+"
# Starts only at the head of a run and never gives back, so a long run is read once.
TRAILING_SEPARATORS = r"(?<!\W)\W++\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: Column | str) -> Column:
    """Decode bytes as UTF-8; every invalid sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_utf8(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8, null for null."""
    return F.is_valid_utf8(_col(c).cast("string"))


def utf8_bytes(c: Column | str) -> Column:
    """Encode text as UTF-8 bytes."""
    return F.encode(_col(c), "UTF-8")


def tokenize(text: Column | str) -> Column:
    """Split a line into lower-case word tokens.

    The line is lower-cased (locale-free) and split on runs of characters other
    than ASCII letters, digits and underscore. A leading run gives an empty first
    token, trailing runs give nothing, an empty line gives one empty token, and a
    separator-only or null line gives no tokens (an empty array; null for null).
    Stripping the trailing run before a plain ``split`` keeps the expression free
    of lambdas, so it stays in generated code.
    """
    return split_lowered(F.lower(_col(text)))


def split_lowered(low: Column | str) -> Column:
    """The tokenizer's split of text that is already lower-cased.

    Lower-casing never turns a non-empty text empty, so the empty-line rule
    can be tested after it. Jobs lower-case in a projection of their own and
    split here, so the decoded, lower-cased line is computed once per record.
    """
    low = _col(low)
    return (F.when(low.isNull(), F.lit(None).cast("array<string>"))
            .when(low == "", F.array(F.lit("")))
            .when(~low.rlike(WORD_CHAR), F.array().cast("array<string>"))
            .otherwise(F.split(F.regexp_replace(low, TRAILING_SEPARATORS, ""), SEPARATOR_RUN)))


def unicode_words(text: Column | str) -> Column:
    """Lower-case words of a text in any script: runs of letters, combining marks, numbers and ``_``."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(r"([\p{L}\p{M}\p{N}_]+)"), F.lit(1))


def lowered_line(value_bytes: Column | str) -> Column:
    """A binary record value decoded as UTF-8 and lower-cased."""
    return F.lower(utf8_text(value_bytes))


# White space for line classification: U+0009..U+000D, U+0020, U+0085, U+00A0
# and the Unicode space separators (category Zs).
BLANK_LINE = r"^[\t\n\x{0B}\f\r \x{85}\x{A0}\p{Zs}]+\z"


def is_blank(text: Column | str) -> Column:
    """True for a non-empty text made only of white space."""
    return _col(text).rlike(BLANK_LINE)


def has_word_char(text: Column | str) -> Column:
    """True when the text holds an ASCII letter, digit or underscore."""
    return _col(text).rlike(WORD_CHAR)
