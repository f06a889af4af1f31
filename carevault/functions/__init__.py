"""Column expressions built from Spark built-ins: dates, text, cryptography."""
