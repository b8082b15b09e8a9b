"""Readers and writers for tables, snapshots, deliveries, datasets and the operational store."""
