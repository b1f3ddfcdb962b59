"""Like event recording, counter maintenance and charts."""
