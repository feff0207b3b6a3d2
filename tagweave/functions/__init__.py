"""Column expressions that use only built-in functions, so they run inside the JVM."""
