"""Expressions that derive fault classes, labels and losses from class probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlens.schemas import FAULT_LABELS

MIN_PROBABILITY = 1e-7


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of an array's maximum. Ties resolve to the first occurrence."""
    return F.array_position(values, F.array_max(values)) - 1


def fault_label(fault_class: Column) -> Column:
    return F.get(F.lit(list(FAULT_LABELS)), fault_class.cast("int"))


def cross_entropy(probabilities: Column | str, label: Column) -> Column:
    """Return the per-example cross-entropy loss, clipping the probability to avoid log(0)."""
    return -F.ln(F.greatest(F.get(probabilities, label), F.lit(MIN_PROBABILITY)))
