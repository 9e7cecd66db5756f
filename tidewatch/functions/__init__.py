"""Column-level building blocks (pure ``Column`` expressions, evaluated inside the JVM)."""
