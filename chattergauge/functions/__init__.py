"""Column expressions for text, time, numbers and JSON that need no shuffles or Python UDFs."""
