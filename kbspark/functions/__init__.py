"""Column helpers. Every helper is a built-in Spark expression, so it stays inside whole-stage codegen."""
