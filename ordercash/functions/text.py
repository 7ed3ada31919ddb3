"""Key normalisation, blanks and accent-insensitive matching."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: str | Column) -> Column:
    """Trimmed, upper-cased key; ids typed by hand differ in case and blanks."""
    return F.upper(F.trim(col(c)))


def blank_to_null(c: str | Column) -> Column:
    """NULL for values that are empty after trimming, the value otherwise."""
    c = col(c)
    return F.when(F.trim(c) == "", F.lit(None)).otherwise(c)


def trimmed_or_null(c: str | Column) -> Column:
    """Trimmed text with blanks read as NULL."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def digits_only(c: str | Column) -> Column:
    """Only the digits of a phone number; NULL when none remain."""
    return F.nullif(F.regexp_replace(col(c), r"[^0-9]", ""), F.lit(""))


def _fold_table() -> tuple[str, str]:
    # Rule: a Latin letter with diacritics folds to its base letter
    # (canonical decomposition without combining marks). The stroke letters
    # have no decomposition and are added explicitly.
    src, dst = [], []
    for code in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(code)
        base = "".join(x for x in unicodedata.normalize("NFD", ch)
                       if not unicodedata.combining(x))
        if len(base) == 1 and base.isascii() and base.isalpha() and base != ch:
            src.append(ch)
            dst.append(base)
    # Vietnamese d with stroke, lower and upper case.
    src += ["đ", "Đ"]
    dst += ["d", "D"]
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _fold_table()


def fold_accents(c: str | Column) -> Column:
    """Lower-case text without diacritics: 'Nguyễn Đức' -> 'nguyen duc'."""
    return F.translate(F.lower(col(c)), _FOLD_SRC, _FOLD_DST)


def fold_text(text: str) -> str:
    """The same folding for a literal search text, applied on the driver."""
    table = str.maketrans(_FOLD_SRC, _FOLD_DST)
    return text.strip().lower().translate(table)


def contains_folded(c: str | Column, text: str) -> Column:
    """Substring match ignoring case and accents; an empty text matches all."""
    needle = fold_text(text)
    if needle == "":
        return F.lit(True)
    return F.coalesce(F.contains(fold_accents(c), F.lit(needle)), F.lit(False))
