"""Text forms of frequency-table rows: report lines and storage labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def report_line(keys: Sequence[Column], n: Column) -> Column:
    """``value: n`` for one key, ``[a, b]: n`` for several; NULL prints as ``null``."""
    if len(keys) == 1:
        head = _text(keys[0])
    else:
        head = F.concat(F.lit("["), F.concat_ws(", ", *[_text(k) for k in keys]), F.lit("]"))
    return F.concat(head, F.lit(": "), n.cast("string"))


def storage_label(keys: Sequence[Column]) -> Column:
    """One label per group: each part's spaces become ``_``, parts are joined
    by ``_``. Any NULL part makes the label NULL (``concat`` propagates it)."""
    parts: list[Column] = []
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit("_"))
        parts.append(F.replace(k.cast("string"), F.lit(" "), F.lit("_")))
    return F.concat(*parts)
