"""Column expressions for JSON, numbers, text, URLs, set similarity and the wire format."""
