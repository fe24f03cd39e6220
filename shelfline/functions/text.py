"""String rules that follow the JVM's String.split and String.trim.

The listing rules were first written against Java strings, and Spark's own
``split`` and ``trim`` differ from them in ways that change which rows are valid:

* Java's ``split`` drops trailing empty parts (``"a/b/"`` gives two parts, ``"//"``
  none, ``""`` one empty part); Spark's keeps them.
* Java's ``trim`` strips every character from U+0000 to U+0020; Spark's strips only
  spaces. U+00A0 and U+3000 are not stripped by either.

All helpers here are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Java's String.trim removes: U+0000 to U+0020 inclusive.
JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends, as Java's String.trim does."""
    return F.btrim(_col(c), F.lit(JAVA_TRIM_CHARS))


def java_split(c: Column | str, sep: str) -> Column:
    """Split on the literal ``sep`` and drop trailing empty parts, as Java's split.

    A string made only of separators gives an empty array; the empty string gives
    one empty part; null gives null. This is exact for separators that cannot
    overlap themselves (``/``, ``-``, `` ``, ``(``, ``人``, ``": "``).
    """
    s = _col(c)
    if len(sep) == 1:
        # One literal character (escaped when special) takes the JVM's split fast
        # path, and its trailing runs come off with a plain right trim, no regex.
        quoted = ("\\" + sep) if sep in ".$|()[]{}^?*+\\" else sep
        stripped = F.rtrim(s, F.lit(sep))
    else:
        quoted = "\\Q" + sep + "\\E"
        stripped = F.regexp_replace(s, F.lit("(?:" + quoted + ")+\\z"), F.lit(""))
    return (
        F.when(s.isNull(), F.lit(None).cast("array<string>"))
        .when((s != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def part_from_end(arr: Column, k: int) -> Column:
    """The k-th element from the end (k >= 1), null when the array is shorter."""
    return F.try_element_at(arr, F.lit(-k))


def only_char(c: Column | str, ch: str) -> Column:
    """True when the string is non-empty and made only of the character ``ch``."""
    s = _col(c)
    return (s != F.lit("")) & (F.replace(s, F.lit(ch), F.lit("")) == F.lit(""))


def ascii_digits(c: Column | str) -> Column:
    """True when the string is one or more ASCII digits and nothing else."""
    return F.regexp_like(_col(c), F.lit("^[0-9]+\\z"))


def decimal_numeral(c: Column | str) -> Column:
    """True for digits with an optional '.' followed by digits, nothing else."""
    return F.regexp_like(_col(c), F.lit("^[0-9]+(\\.[0-9]+)?\\z"))
