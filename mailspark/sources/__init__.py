"""Sources and sinks: mail trees on a file system, listings, emails tables, saved models."""
