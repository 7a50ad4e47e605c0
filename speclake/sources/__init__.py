"""Readers and writers for drop folders, CSV tables, date-partitioned zones and persisted state."""
