"""Plans that enrich host messages and compute the counts and averages used for enrichment."""
