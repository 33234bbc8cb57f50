"""Models trained on staff decisions and historical reporting delays."""
