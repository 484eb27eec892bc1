"""Data collection jobs: saved-page extraction, second-source ingestion, worklists and coverage checks."""
