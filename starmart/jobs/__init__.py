"""End-to-end batch loads.  Each writes its tables and returns what a caller needs to read them back."""
