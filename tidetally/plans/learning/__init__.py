"""Machine learning plans over the stored messages."""
