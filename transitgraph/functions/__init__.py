"""Column expressions: parsing, wall-clock arithmetic, rounding and geodesy. All run inside the JVM."""
