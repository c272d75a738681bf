"""Column expressions. All run in the JVM, except the adapter for Python UDFs."""
