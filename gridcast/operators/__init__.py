"""gridcast operators."""
