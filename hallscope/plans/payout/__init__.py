"""Analyses of play volume and payout across the whole store."""
