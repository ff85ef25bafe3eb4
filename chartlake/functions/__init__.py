"""Column expressions. All except name normalization run entirely in the JVM."""
