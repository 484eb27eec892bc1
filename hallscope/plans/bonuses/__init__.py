"""Jobs that compare observed bonus counts with their theoretical distributions."""
