"""DuckDB expressions for the Java string rules, used to write reference SQL."""

from __future__ import annotations

import re


def jsplit(expr: str, sep: str) -> str:
    """Split on a literal and drop trailing empty parts (DuckDB lists are 1-based)."""
    pat = "(" + re.escape(sep) + ")+$"
    stripped = f"regexp_replace({expr}, '{pat}', '')"
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL "
        f"WHEN {expr} <> '' AND {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, '{sep}') END)"
    )


def jtrim(expr: str) -> str:
    """Strip U+0000..U+0020 from both ends."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def only(expr: str, ch: str) -> str:
    """True when the text is non-empty and made only of ``ch``."""
    return f"({expr} <> '' AND replace({expr}, '{ch}', '') = '')"


def digits(expr: str) -> str:
    """True when the text is one or more ASCII digits."""
    return f"regexp_full_match({expr}, '[0-9]+')"
