"""Text expressions: trimming, quoting, positional cleaning and name keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Only the space character counts as padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = '"'
# Longest value the feed's quoting accepts; longer values become NULL.
MAX_QUOTED_LENGTH = 128


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove the space character at both ends (tabs and Unicode blanks stay)."""
    return F.trim(col(c))


def quote_field(c: Column | str) -> Column:
    """Wrap in double quotes with inner quotes doubled; NULL for NULL or over 128 characters."""
    c = col(c)
    return F.when(F.char_length(c) <= MAX_QUOTED_LENGTH,
                  F.concat(F.lit(QUOTE), F.replace(c, F.lit(QUOTE), F.lit(QUOTE * 2)), F.lit(QUOTE)))


def quote_literal(value: str) -> Column:
    """A constant feed field, already quoted."""
    return F.lit(QUOTE + value.replace(QUOTE, QUOTE * 2) + QUOTE)


def ssn_digits(c: Column | str) -> Column:
    """Positional SSN cleaning: characters 1-3, 5-6 and the last four.

    It assumes the ``NNN-NN-NNNN`` layout, so ``900123456`` becomes
    ``900233456``; that is what the feed sends, so it is kept.
    """
    c = F.rtrim(col(c))
    return F.concat(F.left(c, F.lit(3)), F.substring(c, 5, 2), F.right(c, F.lit(4)))


def without_commas(c: Column | str) -> Column:
    """Delete every comma, then trim spaces at both ends."""
    return F.trim(F.replace(col(c), F.lit(","), F.lit("")))


def escape_entities(c: Column | str) -> Column:
    """Write ``&``, ``<`` and ``>`` as XML entities, ampersand first."""
    c = F.replace(col(c), F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    return F.replace(c, F.lit(">"), F.lit("&gt;"))


def concat_blank_nulls(*parts: Column | str) -> Column:
    """Concatenate, reading NULL parts as the empty string."""
    return F.concat(*[F.coalesce(col(p), F.lit("")) for p in parts])


def number_text(c: Column | str) -> Column:
    """A number as decimal text."""
    return col(c).cast("string")


def full_name(first: Column | str, last: Column | str, empl_no: Column | str) -> Column:
    """``First Last ID`` as shown in the current employee view."""
    return concat_blank_nulls(first, F.lit(" "), last, F.lit(" "), number_text(empl_no))


def identity_name(first: Column | str, last: Column | str) -> Column:
    """``First Last``: the name part of the person key."""
    return concat_blank_nulls(first, F.lit(" "), last)


def compact_name(first: Column | str, last: Column | str) -> Column:
    """``FirstLast`` as shown in the earlier employee view."""
    return concat_blank_nulls(first, last)


def department_label(home_orgn: Column | str, description: Column | None = None) -> Column:
    """``code-description``; the hyphen stays when either part is missing."""
    desc = F.rtrim(description) if description is not None else F.lit(None).cast("string")
    return concat_blank_nulls(number_text(home_orgn), F.lit("-"), desc)


def name_key(c: Column | str) -> Column:
    """Vendor-name key: lower case, without . , & - ' and with whitespace runs collapsed."""
    c = F.lower(col(c))
    c = F.regexp_replace(c, r"[.,&'\-]", "")
    c = F.regexp_replace(c, r"\s+", " ")
    return F.trim(c)


def sorted_list_text(items: Column, escape: bool = True) -> Column:
    """Join a set of strings sorted by code point with commas; NULL when empty."""
    joined = F.array_join(F.sort_array(items), ",")
    if escape:
        joined = escape_entities(joined)
    return F.when(F.size(items) > 0, joined)


def clean_address(addr1: str = "addr1", addr2: str = "addr2", city: str = "city",
                  state: str = "state_id", zip_code: str = "zip") -> list[Column]:
    """The feed's address fields: commas dropped from street 1, city and state, all trimmed,
    street 2 defaulted to '' (its commas kept), and five ZIP characters."""
    return [without_commas(addr1).alias("street1"),
            F.trim(F.coalesce(col(addr2), F.lit(""))).alias("street2"),
            without_commas(city).alias("city"), without_commas(state).alias("state"),
            F.substring(col(zip_code), 1, 5).alias("zip")]
