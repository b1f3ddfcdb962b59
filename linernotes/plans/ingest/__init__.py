"""Load feed records into the catalog."""
