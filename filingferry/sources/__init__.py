"""Data sources for records and documents, and table and file storage for results."""
