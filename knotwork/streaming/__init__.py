"""Structured Streaming jobs that keep graph tables and metrics up to date."""
