"""Column expressions: text-to-type parsing, file-name periods and flags."""
