"""Readers and writers for lake layers, snapshots, file listings, the catalog and data providers."""
