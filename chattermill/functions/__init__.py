"""Column expressions for JSON values, tokenisation, timestamps and the published text formats."""
