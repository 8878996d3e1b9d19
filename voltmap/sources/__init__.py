"""Readers for the raw tables and exports, and sinks for published tables."""
