"""Warehouse tables for analytics."""
