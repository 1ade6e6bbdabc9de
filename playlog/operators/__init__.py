"""Reusable DataFrame operators: temporal joins, alarm pairing, sweeps and reconciliation."""
