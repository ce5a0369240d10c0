"""Text cleaning expressions for the delivered files.

They read locale-formatted text the way the warehouse loads always have, quirks
included (hemisphere letters and units are dropped, not interpreted), and return NULL
instead of failing so that callers can quarantine the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from the ends of delivered values: ASCII white space (tab, LF,
# VT, FF, CR, space) and every Unicode space separator, the no-break space U+00A0
# among them.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x20\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# What must remain of a coordinate after cleaning: optional leading '-', digits with
# at most one '.', at least one digit.
_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL or the empty string; nothing is trimmed."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def not_blank(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, the no-break space included."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def decimal_text(c: Column | str) -> Column:
    """Keep digits, ',', '.' and '-' and turn ',' into '.'; no validation yet."""
    return F.translate(F.regexp_replace(_col(c), r"[^0-9,.\-]", ""), ",", ".")


def clean_decimal(c: Column | str) -> Column:
    """Coordinate text as a double: '-12,25°' -> -12.25, '23,5 S' -> 23.5.

    NULL when the cleaned text is not a plain decimal number ('1.234,5', 'n/a', '').
    """
    t = decimal_text(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def clean_scaled_digits(c: Column | str, places: int = 3) -> Column:
    """Voltage text as kilovolts: every digit in order, read as one integer, / 1000.

    '500.000' and '500000 V' -> 500.0, '500 kV' -> 0.5; NULL when there is no digit.
    The decimal point is moved in the text, so any number of digits is read and rounded
    once.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(digits != F.lit(""), F.concat(digits, F.lit(f"e-{places}")).cast("double"))


def clean_optional_int(c: Column | str) -> Column:
    """Optional integer text: '' and non-integers give NULL; ASCII spaces at the ends
    are ignored; values outside 32 bits give NULL."""
    t = F.btrim(_col(c), F.lit(" "))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def parse_int_text(c: Column | str) -> Column:
    """Integer text after stripping white space and NBSP; NULL if it is not one."""
    t = strip_space(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def parse_decimal_mark_text(c: Column | str) -> Column:
    """Decimal text whose single decimal mark may be ',' or '.', e.g. '13,82'."""
    t = strip_space(c)
    ok = t.rlike(r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$")
    return F.when(ok, F.translate(t, ",", ".").try_cast("double"))
