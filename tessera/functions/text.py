"""Text clean-up expressions shared by the retail and migration jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters with the Unicode White_Space property: tab to carriage return,
#: space, next line, no-break space, ogham space mark, en quad to hair space,
#: line and paragraph separators, narrow no-break space, medium mathematical
#: space and ideographic space.  Spelled as a character class that Java and
#: RE2 (DuckDB) read the same way.
WHITE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

#: The same White_Space characters as a plain string, for ``btrim``.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (null stays null).

    ``btrim`` with an explicit character set stays inside generated code and
    is an order of magnitude cheaper than an anchored regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def clean_text(col: Column | str) -> Column:
    """Strip Unicode white space at both ends; empty text becomes null."""
    return F.nullif(strip_space(col), F.lit(""))


def remove_space(col: Column | str) -> Column:
    """Remove every Unicode white-space character."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, WHITE_SPACE_CLASS, "")
