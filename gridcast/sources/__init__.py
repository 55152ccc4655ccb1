"""gridcast sources."""
