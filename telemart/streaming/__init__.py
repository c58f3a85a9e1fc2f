"""Structured Streaming variants of staging, quarantine and the analytics table."""
