"""Dispatcher alerting: alert lists, the digest, change detection and the scheduled run."""
