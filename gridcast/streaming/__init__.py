"""gridcast streaming."""
