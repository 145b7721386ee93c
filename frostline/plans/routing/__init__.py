"""Rerouting jobs: single-leg alternatives, multi-hop routes and fleet-wide capacity allocation."""
