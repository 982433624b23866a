"""Readers and writers for raw deliveries, typed tables, CSV exports and shared scratch space."""
