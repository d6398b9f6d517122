"""Column expressions for timestamps, subjects, links, request paths and JSON bodies. All run in the JVM."""
