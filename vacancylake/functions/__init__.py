"""Column expressions for text, markup, JSON, timestamps and the fields of stored ads."""
