"""Feed readers, table storage and landing of arriving files."""
