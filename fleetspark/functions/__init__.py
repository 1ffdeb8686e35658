"""Column-level helpers: time parsing, text clean-up and JSON handling."""
