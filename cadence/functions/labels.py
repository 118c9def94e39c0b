"""Canonical spelling of catalog labels (genre and mood)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_key(col: Column) -> Column:
    """Matching key of a label: surrounding spaces stripped, case folded, spaces and hyphens ignored."""
    return F.lower(F.regexp_replace(F.trim(col), "[ \\-]", ""))


def _python_key(label: str) -> str:
    return label.strip().replace(" ", "").replace("-", "").lower()


def canonical_label(col: Column, labels: Sequence[str]) -> Column:
    """The canonical spelling among ``labels`` that ``col`` matches, else null."""
    mapping = F.create_map(*[F.lit(x) for label in labels for x in (_python_key(label), label)])
    return F.element_at(mapping, label_key(col))


def is_canonical(col: Column, labels: Sequence[str]) -> Column:
    """True when ``col`` is exactly one of ``labels`` (case and spaces matter)."""
    return col.isin(list(labels))
