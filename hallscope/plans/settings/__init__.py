"""Estimates of each machine's hidden setting, and hall-level analyses based on them."""
