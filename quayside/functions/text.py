"""Column expressions that clean and type feed text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation. Parsing is strict: a value that is not exactly the expected
shape becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.schemas import MONEY

# The Unicode White_Space characters (the set Java's \\s matches with the
# Unicode flag): tab to carriage return, space, next line, no-break space,
# ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000")
_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?$|^[+-]?\.[0-9]+$"
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Values without white space around them, which most are, need no trimming.
_CLEAN_INT = r"^[+-]?[0-9]+\z"
_CLEAN_MONEY = r"^[+-]?[0-9]{1,16}(?:\.[0-9]{1,2})?\z"
_CLEAN_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and NBSP stay."""
    return F.trim(col_of(c))


def strip_white(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (a plain trim, no regex)."""
    return F.btrim(col_of(c), F.lit(UNICODE_WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for a non-NULL value that is empty or only Unicode white space."""
    return F.length(strip_white(c)) == 0


def parse_int(c: Column | str) -> Column:
    """An optional sign and ASCII digits within 32 bits, after stripping white space.

    Anything else ('X12', '', '4.7', '3000000000') is NULL; '0100' is 100.
    """
    c, s = col_of(c), strip_white(c)
    return F.when(c.rlike(_CLEAN_INT), c.try_cast("int")).when(s.rlike(_INT_TEXT), s.try_cast("int"))


def parse_money(c: Column | str) -> Column:
    """A plain decimal numeral rounded half away from zero to cents, else NULL.

    Accepts an optional sign, digits and an optional fraction; thousands
    separators, currency signs and exponents make the value NULL. Only the
    third fraction digit decides the rounding, so the fraction is cut to three
    digits first, which keeps arbitrarily long fractions exact.
    """
    c, s = col_of(c), strip_white(c)
    cut = F.regexp_extract(s, r"^([+-]?[0-9]*)(\.[0-9]{0,3})?", 0)
    exact = F.when(s.rlike(_DECIMAL_TEXT), cut.try_cast("decimal(38,3)"))
    return F.when(c.rlike(_CLEAN_MONEY), c.try_cast(MONEY)).otherwise(F.round(exact, 2).try_cast(MONEY))


def parse_iso_date(c: Column | str) -> Column:
    """Exactly yyyy-MM-dd with two-digit month and day naming a real date."""
    c, s = col_of(c), strip_white(c)
    return (F.when(c.rlike(_CLEAN_ISO_DATE), c.try_cast("date"))
            .when(s.rlike(_ISO_DATE_TEXT), F.try_to_date(s, "yyyy-MM-dd")))


def text_length(c: Column | str) -> Column:
    """Length in characters ignoring trailing spaces."""
    return F.length(F.rtrim(col_of(c)))


def int_text(c: Column | str) -> Column:
    """An integer as decimal text; NULL stays NULL."""
    return col_of(c).cast("string")
