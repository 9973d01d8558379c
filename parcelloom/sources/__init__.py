"""Readers for the carrier's tables, feeds and files, and writers for job output."""
