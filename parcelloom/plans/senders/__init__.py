"""Sender profiles and shipping volumes."""
