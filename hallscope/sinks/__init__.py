"""Output sinks: the store and its loader, report workbooks, exports and upserted tables."""
