"""Column expressions. Everything here builds JVM-side expressions; no Python runs per row."""
