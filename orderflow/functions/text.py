"""String helpers with Python's rules for digits, integers and stripping."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, for ``translate``.

    Python's ``int()`` and ``str.isdecimal`` accept all of them; the table is built from
    the Unicode database rather than written out.
    """
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if ch > "\x7f" and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digits()


def ascii_digits(text: Column) -> Column:
    """Map every Unicode decimal digit to its ASCII digit."""
    return F.translate(text, _DIGITS_FROM, _DIGITS_TO)


def is_decimal_digits(text: Column) -> Column:
    """Non-empty and made only of decimal digits (Unicode ``Nd``)."""
    return F.coalesce(text.rlike("(?U)^\\d+\\z"), F.lit(False))


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, "(?U)^\\s+|\\s+$", "")


def is_py_int(text: Column) -> Column:
    """Whether ``int(text)`` would succeed, however large the number is."""
    return F.coalesce(_trimmed(text).rlike("(?U)^[+-]?\\d+(?:_\\d+)*\\z"), F.lit(False))


def py_int(text: Column) -> Column:
    """``int(text)`` for base-10 text as Python parses it, else NULL.

    Surrounding white space is ignored, one optional sign is allowed, digits may be any
    Unicode decimal digit, and single underscores may separate digits. Values outside
    the 64-bit range are NULL.
    """
    digits = F.regexp_replace(ascii_digits(_trimmed(text)), "_", "")
    return F.when(is_py_int(text), digits.try_cast("bigint"))


def lstrip_underscores(text: Column) -> Column:
    """``text.lstrip("_")``."""
    return F.regexp_replace(text, "^_+", "")


def odoo_ref_id(ref: Column) -> Column:
    """The ERP id in an ``odoo-<int>`` reference, else NULL.

    Only text that starts with ``odoo-`` counts; the rest must parse as a Python integer.
    """
    return F.when(ref.startswith("odoo-"), py_int(F.substring(ref, 6, 1 << 30)))
