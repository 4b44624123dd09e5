"""Text normalization and code-to-label mapping."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C to U+001F. Spark's built-in trim only strips spaces.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def fill_null(value: Column | str, default: object) -> Column:
    """Replace null with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def trim_text(text: Column | str, default: str | None = None) -> Column:
    """Trim surrounding whitespace. Blank strings become empty; ``default`` only replaces null."""
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    return trimmed if default is None else fill_null(trimmed, default)


def clean_text(text: Column | str, default: str | None = None) -> Column:
    """Trim and upper-case text, giving the normalized form used to compare codes and ids."""
    cleaned = F.upper(trim_text(text))
    return cleaned if default is None else fill_null(cleaned, default)


def clean_id(column: str, default: str | None = None) -> Column:
    """Normalize an id column like :func:`clean_text`, with a fast path for very large tables.

    Most ids start and end with visible ASCII, and checking that costs a quarter as much as a trim.
    """
    edge_exprs = column, f"substring({column}, -1)"
    is_trimmed = F.expr(
        " AND ".join(f"{expr} >= '!' AND {expr} <= '~'" for expr in edge_exprs)
    )
    return F.when(is_trimmed, F.upper(column)).otherwise(clean_text(column, default))


def lookup_label(code: Column | str, labels: Mapping) -> Column:
    """Map a code to its label, returning null for unmapped codes."""
    label_map = F.create_map(*map(F.lit, chain.from_iterable(labels.items())))
    return F.try_element_at(label_map, code)


def recode(code: Column | str, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, leaving unmapped codes unchanged."""
    return F.coalesce(lookup_label(code, labels), code)
