"""Raw table readers and warehouse table management."""
