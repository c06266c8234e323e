"""Column-expression building blocks (all evaluated inside the JVM)."""
