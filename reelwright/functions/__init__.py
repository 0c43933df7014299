"""Column expressions. They use Spark's built-in functions only and run in the JVM."""
