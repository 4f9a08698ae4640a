"""Column expressions over the event export. All are built-ins, so they stay in the JVM."""
