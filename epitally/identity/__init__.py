"""Identity resolution: link a person's records across different names, ids and birth dates."""
