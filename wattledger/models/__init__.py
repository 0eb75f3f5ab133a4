"""Statistical models of energy consumption, fitted across all meters."""
