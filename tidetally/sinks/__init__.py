"""Writers for tables, batch folders and topics. Retrying a write never duplicates stored output."""
