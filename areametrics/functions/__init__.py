"""Column-to-Column helpers.  Every function returns a built-in Spark expression,
so it runs inside whole-stage code generation with no Python worker."""
