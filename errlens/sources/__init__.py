"""Readers of stored tables, error directories and text logs (batch and
stream), and the CSV and JSON exports."""
