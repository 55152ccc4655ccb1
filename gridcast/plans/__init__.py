"""gridcast plans."""
