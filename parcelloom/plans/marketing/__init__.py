"""Mailing lists, audiences, consent and privacy."""
