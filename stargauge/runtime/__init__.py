"""Runtime utilities for workload sizing, persistence and distributed aggregation."""
