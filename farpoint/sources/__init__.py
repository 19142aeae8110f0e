"""Table readers with explicit schemas, parameter checks and raw-line parsers."""
