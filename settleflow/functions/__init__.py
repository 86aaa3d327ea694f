"""Column expressions shared by the jobs. All of them stay JVM-side."""
