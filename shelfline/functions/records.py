"""Record assembly: the JSON wire form and the plain comma-terminated text form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_record(names: Sequence[str]) -> Column:
    """One JSON object of the named columns; null attributes are left out."""
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "true"})


def comma_terminated(cols: Sequence[Column | str]) -> Column:
    """Every field followed by ',' (the last one too), null written as nothing.

    No quoting or escaping: commas inside values stay as they are.
    """
    items = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.concat(F.array_join(F.array(*items), ",", ""), F.lit(","))
