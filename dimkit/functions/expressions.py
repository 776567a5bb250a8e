"""Scalar column expressions, all built from JVM-side Spark functions.

Each helper returns a ``Column`` so it stays inside whole-stage code generation;
none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Fact measure type: money with four decimal places.
MONEY = "decimal(19,4)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: ColumnOrName, middle: ColumnOrName, last: ColumnOrName) -> Column:
    """First, middle and last name joined by single blanks, NULL parts as empty text.

    Parts are taken as stored, so a NULL middle name leaves two blanks between
    the first and last name.
    """
    return F.concat(
        F.coalesce(_col(first), F.lit("")),
        F.lit(" "),
        F.coalesce(_col(middle), F.lit("")),
        F.lit(" "),
        F.coalesce(_col(last), F.lit("")),
    )


def line_total(unit_price: ColumnOrName, qty: ColumnOrName) -> Column:
    """Unit price times quantity as money; the discount is not applied."""
    return (_col(unit_price) * _col(qty)).cast(MONEY)


def convert_strict(c: ColumnOrName, data_type: str) -> Column:
    """Cast that fails the job on unreadable text (ANSI cast; blanks around are accepted)."""
    return F.trim(_col(c)).cast(data_type)


def locale_decimal(c: ColumnOrName, precision: int, scale: int) -> Column:
    """Read a number written with a decimal comma and optional thousands dots.

    Every '.' is removed and ',' becomes '.', then the text is cast with
    ``try_cast``: text that is not a number, or that overflows
    ``decimal(precision, scale)``, gives NULL.
    """
    cleaned = F.replace(F.replace(_col(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return cleaned.try_cast(f"decimal({precision},{scale})")


def find_text(needle: Column | str, c: ColumnOrName, start: int = 1) -> Column:
    """1-based position of ``needle`` in the text, 0 when absent, NULL for NULL text."""
    n = F.lit(needle) if isinstance(needle, str) else needle
    return F.position(n, _col(c), F.lit(start))


def add_days(c: ColumnOrName, n: int | ColumnOrName) -> Column:
    """Date plus ``n`` days."""
    return F.date_add(_col(c), n if isinstance(n, int) else _col(n))


def date_parts(c: ColumnOrName) -> dict[str, Column]:
    """English weekday name, month name and weekday number (Sunday = 1) of a date."""
    d = _col(c)
    return {
        "week_day_name": F.date_format(d, "EEEE"),
        "month_name": F.date_format(d, "MMMM"),
        "week_day_number": F.dayofweek(d).cast("smallint"),
    }


def load_time() -> Column:
    """The current local time without time zone, fixed for one query."""
    return F.localtimestamp()


def fixed_char(c: ColumnOrName, n: int) -> Column:
    """Fixed-width text: cut to ``n`` characters or padded with blanks to ``n``."""
    return F.rpad(_col(c), n, " ")


def fold_text(c: ColumnOrName) -> Column:
    """Text with trailing blanks removed and case folded, accents kept.

    Going to upper case and back joins letters that differ in lower case only
    ('ſ' and 's', 'ß' and 'ss'), as Unicode case folding does. The dotless 'ı'
    is kept apart from 'i', and final sigma 'ς' becomes 'σ'. Catalyst drops
    the inner one of two directly nested case conversions; the translation
    between them prevents that.
    """
    lowered = F.translate(F.lower(F.rtrim(_col(c))), "ı", "\ue000")
    return F.translate(F.lower(F.translate(F.upper(lowered), "\ue000", "ı")), "ς", "σ")


def text_equal_ignoring_case(a: ColumnOrName, b: ColumnOrName) -> Column:
    """NULL-safe equality of two texts compared through :func:`fold_text`."""
    return fold_text(a).eqNullSafe(fold_text(b))


def collated_compare(left: ColumnOrName, right: ColumnOrName, collation: str = "UTF8_LCASE_RTRIM") -> Column:
    """Equality of two texts under one collation, for text from sources with different rules.

    The default ignores case and trailing blanks letter by letter.
    """
    return F.collate(_col(left), collation) == F.collate(_col(right), collation)
