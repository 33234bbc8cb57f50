"""Data-quality audits that show how the rules classified records and which records they dropped."""
