"""Name normalisation for sires and dams, so spelling variants of a parent match."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case Latin letters that no combining accent makes, and their base letters.
STROKED = {"Đ": "D", "Ħ": "H", "Ł": "L", "Ø": "O", "Ŧ": "T"}
# Names are decomposed nowhere in Spark SQL, so each accented upper-case Latin letter is mapped to the base letter that
# Unicode decomposes it to.
_BASES = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]
          if unicodedata.normalize("NFD", chr(c))[0] in string.ascii_uppercase} | STROKED
ACCENTED, BASE_LETTERS = "".join(_BASES), "".join(_BASES.values())

# Ligatures and letters that expand to two base letters.
EXPANSIONS = (("Œ", "OE"), ("Æ", "AE"), ("ß", "SS"), ("ẞ", "SS"), ("Þ", "TH"))

# White space of every kind that Unicode has.
SPACE_CLASS = r"[\s\p{Z}\u0085]"

UNKNOWN = "UNKNOWN"


def strip_accents(upper_text: Column) -> Column:
    """Replace accented Latin letters by their base letters."""
    out = F.translate(F.regexp_replace(upper_text, r"\p{M}+", ""), ACCENTED, BASE_LETTERS)
    for letter, base in EXPANSIONS:
        out = F.replace(out, F.lit(letter), F.lit(base))
    return out


def normalize_parent_name(name: Column) -> Column:
    """Normalise a sire or dam name.

    In order: upper-case; strip accents; remove parenthesised groups (country
    suffixes such as "(FR)") with the white space before them; remove white
    space around hyphens; collapse white-space runs to one space; trim.  An
    empty result or NULL becomes 'UNKNOWN'.  The result is idempotent.
    """
    out = strip_accents(F.upper(name))
    out = F.regexp_replace(out, SPACE_CLASS + r"*\([^)]*\)", "")
    out = F.regexp_replace(out, SPACE_CLASS + r"*-" + SPACE_CLASS + "*", "-")
    out = F.regexp_replace(out, SPACE_CLASS + "+", " ")
    out = F.trim(out)
    return F.coalesce(F.nullif(out, F.lit("")), F.lit(UNKNOWN))
