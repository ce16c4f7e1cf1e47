"""Column expressions that use Spark's built-in functions and run in the JVM."""
