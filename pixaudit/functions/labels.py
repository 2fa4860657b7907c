"""Label and identifier expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names of the binary task: code 0 is normal, code 1 is pneumonia.
LABEL_NAMES = {0: "normal", 1: "pneumonia"}
UNKNOWN_LABEL = "unknown"
CLASS_ORDER = ["normal", "pneumonia", "unknown"]
SPLIT_ORDER = ["train", "val", "test"]


def label_name(label: Column | str, names: dict[int, str] | None = None) -> Column:
    """Class name for a label code, ``unknown`` for any other code or NULL."""
    label = F.col(label) if isinstance(label, str) else label
    mapping = F.create_map(*[x for k, v in (names or LABEL_NAMES).items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, label.cast("long")), F.lit(UNKNOWN_LABEL))


def image_id(split: Column | str, position: Column | str) -> Column:
    """``<split>_<position>`` with the position padded to at least five digits.

    ``format_string`` pads without truncating, unlike ``lpad``.
    """
    split = F.col(split) if isinstance(split, str) else split
    position = F.col(position) if isinstance(position, str) else position
    return F.format_string("%s_%05d", split, position)


def category_ordinal(col: Column | str, order: list[str]) -> Column:
    """1-based position of ``col`` in ``order``; unlisted values come after."""
    col = F.col(col) if isinstance(col, str) else col
    expr = F.lit(len(order) + 1)
    for i, value in reversed(list(enumerate(order, start=1))):
        expr = F.when(col == F.lit(value), F.lit(i)).otherwise(expr)
    return expr


def base_name(path: Column | str) -> Column:
    """File name after the last ``/``."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)
