"""Text and value cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_text(c) -> Column:
    """Category text trimmed, lower-cased and with spaces removed.

    Folds spelling variants such as ``'Comp2 '``, ``'ERROR4'`` and
    ``'error 3'`` onto their canonical form; null stays null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.replace(F.trim(c), F.lit(" "), F.lit("")))


def nan_to_null(c) -> Column:
    """A double column with NaN replaced by null, so aggregates skip it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def code_to_name(code, names, default=None) -> Column:
    """Maps a 1-based class code to its name; null or out-of-range gives ``default``.

    Written as CASE branches: ``element_at`` on a literal array is not null-safe
    for a null index in every plan.
    """
    code = F.col(code) if isinstance(code, str) else code
    branches = [F.when(code == i + 1, F.lit(n)) for i, n in enumerate(names)]
    tail = [F.lit(default)] if default is not None else []
    return F.coalesce(*branches, *tail)
