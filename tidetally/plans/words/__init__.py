"""Plans that count words."""
