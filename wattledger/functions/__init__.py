"""Column expressions: calendar periods, counter arithmetic and JSON payloads."""
