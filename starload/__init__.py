"""Build, refresh, audit and report on a mobile-roaming star schema with Spark."""

__version__ = "0.1.0"
