"""Per-hall reports. Each returns its cells in long format and writes them to sheets in wide format."""
