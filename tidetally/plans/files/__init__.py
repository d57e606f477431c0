"""Plans over stored text files."""
