"""Strict number parsing for the text identifier and amount columns of the feeds.

Channel systems deliver identifiers and amounts as free text.  Both parsers are
plain column expressions (regex guard + ``try_cast``), so they stay inside
whole-stage codegen and never fail a job: anything unreadable becomes 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An identifier is a whole number other than 0: an optional sign and ASCII digits, nothing else.
# \A and \z anchor the whole text (Java's $ would also match before a final newline).
IDENTIFIER_PATTERN = r"\A[+-]?0*[1-9][0-9]*\z"

# Text amounts follow the JVM's floating-point literal grammar: surrounding
# characters up to U+0020 are ignored; then an optional sign and either decimal
# digits with at most one point, an optional exponent and an optional d/D/f/F
# suffix, a hexadecimal significand with a binary exponent, or NaN / Infinity.
AMOUNT_PATTERN = (
    r"\A[\x00-\x20]*[+-]?(?:"
    r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
    r"|NaN|Infinity"
    r")[\x00-\x20]*\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_identifier(text: Column | str) -> Column:
    """Whole-number text to ``bigint``; 0, junk, overflow, empty and null give null.

    Leading zeros vanish, so phones ``0555...`` and ``555...`` give one number.
    """
    t = _col(text)
    return F.when(t.rlike(IDENTIFIER_PATTERN), t.try_cast("bigint"))


def parse_long(text: Column | str) -> Column:
    """Like :func:`parse_identifier`, with 0 in place of null."""
    return F.coalesce(parse_identifier(text), F.lit(0).cast("bigint"))


def int_as_long(value: Column | str) -> Column:
    """An integer account column as ``bigint``, with null read as 0."""
    return F.coalesce(_col(value).cast("bigint"), F.lit(0).cast("bigint"))


def amount_is_readable(text: Column | str) -> Column:
    """True when the amount text is a floating-point literal the parser accepts."""
    return F.coalesce(_col(text).rlike(AMOUNT_PATTERN), F.lit(False))


def parse_double(text: Column | str) -> Column:
    """Amount text to ``double``; unreadable, empty and null give 0.0.

    Accepted forms are exactly those of :data:`AMOUNT_PATTERN`, so Spark's own
    extras (``inf``, ``nan``, padded control characters) do not slip through and
    comma decimals or unit suffixes (``1234,56``, ``12.5 TL``) read as 0.0.
    """
    t = _col(text)
    return F.coalesce(
        F.when(t.rlike(AMOUNT_PATTERN), t.try_cast("double")),
        F.lit(0.0),
    )
