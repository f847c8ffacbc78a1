"""Readers and writers for input tables, CSV uploads, snapshots and mutable tables."""
