"""Spark jobs that clean a flat specimen import and load it into a normalized catalog.

The catalog has five tables: taxon, gathering_responsible, site, gathering and
specimen.  Every job is a DataFrame plan; see README.md for the module map.
"""

__all__ = ["model"]
