"""Column expressions. All use built-in Spark functions and run inside the JVM."""
