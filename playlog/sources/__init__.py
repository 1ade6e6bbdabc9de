"""Readers of raw logs and writers of converted tables and reports."""
