"""Table properties: metadata that loads record for subsequent jobs."""

from enum import StrEnum

from starload.sources.tables import Table


class TableProperty(StrEnum):
    """A property that is committed with its table and cleared when the table is replaced."""

    # Any table: the date of its initial load, if one was specified.
    LOADED_ON = "loaded_on"
    # Any table: its state before each refresh, keyed by run date. Holds ``last_key``, ``rows`` and
    # the date it last ``changed``.
    BEFORE_RUNS = "before_runs"
    # Calendar: its first and last day.
    DAYS = "days"
    # Dimension: the last day on which versions were added, and the last key of its initial load.
    LAST_CHANGE = "last_change_of"
    SEEDED_KEYS = "seeded_keys"
    # Dimension: the day before its last refresh, and the count and digest of its rejects.
    LAST_REJECTS = "last_rejects"
    # Dimension: its last key after each late-arriving extract was merged into its history.
    ARRIVALS = "arrivals"
    # Dimension: the location of its hash-bucketed copy, and the table state that copy reflects.
    BUCKETED = "bucketed"
    # Fact table: the ``rules`` of its initial load, and the watermark (``mark``) that load reached.
    FIRST_LOAD = "first_load"
    # Fact table: the cutover watermark (``mark``), and the ``last_key`` and ``last_day`` migrated.
    CUT_OVER = "cut_over"
    # Fact table: its key corrections in order, each with the last day it covered.
    CORRECTED = "corrected"
    # Fact table: the first unarchived ``month``, and the watermark (``mark``) at archive time.
    ARCHIVED = "archived"
    # Fact table: the last ID whose source row is tracked, which allows the fact to be updated.
    TRACKED = "tracked_keys"
    # Fact table: the name of the stream that loads it.
    STREAM = "stream"

    def on(self, table: Table) -> str:
        """Return this property's key for ``table`` in the warehouse's progress metadata."""
        return f"{table.name}.{self}"
