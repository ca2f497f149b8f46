"""Column expressions: flight fields, vectors held in array columns, safe statistics."""
