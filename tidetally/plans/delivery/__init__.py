"""Plans that publish, archive and audit messages."""
