"""Sources and sinks: raw files, source tables, the zone lookup, stored layers and snapshots."""
