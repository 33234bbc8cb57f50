"""Dashboard tables and epidemiological summaries."""
