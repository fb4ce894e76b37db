"""Source schemas, drop-file readers and the zone warehouse."""
