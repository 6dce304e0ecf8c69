"""Operators for reading, profiling, mutating and traversing a property graph."""
