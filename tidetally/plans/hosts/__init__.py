"""Plans that monitor a fleet of hosts."""
