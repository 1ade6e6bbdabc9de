"""Column expressions: time parsing, field extraction, error rules, null filling."""
