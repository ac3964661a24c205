"""Column expressions: text folding, record rendering, schemas and CSV encodings."""
