"""Whole-graph algorithms, written as joins and aggregations over a `Topology`."""
