"""Native column expressions: time conversion, field parsing and text rendering."""
