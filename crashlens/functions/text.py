"""Text normalisation for free-text columns typed by officers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it: ASCII blanks and controls, next line, no-break space, Ogham
# space mark, the general-punctuation spaces, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\u000B\\f\\r\\u001C-\\u001F \\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing white space, no-break spaces included."""
    return F.regexp_replace(c, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def normalise_text(c: Column) -> Column:
    """Trim, collapse inner runs of white space to one space, and upper-case.

    Upper-casing is Unicode-aware and keeps accents (``í`` becomes ``Í``). A letter whose upper case
    would be several letters stays as it is (``ß`` doesn't become ``SS``). An empty result
    becomes NULL, so callers can drop rows with no text in one test.
    """
    collapsed = F.regexp_replace(strip_white_space(c), f"{WHITE_SPACE_CLASS}+", " ")
    letters = F.transform(F.split(collapsed, ""), lambda x: F.when(F.length(F.upper(x)) > 1, x).otherwise(F.upper(x)))
    whole = F.upper(collapsed)
    upper = F.when(F.length(whole) == F.length(collapsed), whole).otherwise(F.array_join(letters, ""))
    return F.when(upper != "", upper)


def is_blank(c: Column) -> Column:
    """Empty or made of white space only (NULL gives NULL)."""
    return c.rlike(f"^{WHITE_SPACE_CLASS}*$")


# The same white space in RE2 syntax, for the DuckDB statements the tests compare against.
WHITE_SPACE_CLASS_RE2 = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def normalise_text_sql(column: str) -> str:
    """DuckDB expression equal to ``normalise_text`` of ``column``."""
    ws = WHITE_SPACE_CLASS_RE2
    stripped = f"regexp_replace({column}, '^{ws}+|{ws}+$', '', 'g')"
    return f"nullif(upper(regexp_replace({stripped}, '{ws}+', ' ', 'g')), '')"
