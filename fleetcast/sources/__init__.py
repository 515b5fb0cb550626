"""Readers and writers of the fleet tables."""

from fleetcast.sources.tables import FleetTables, read_table

__all__ = ["FleetTables", "read_table"]
