"""Column expressions shared by the jobs. All of them are built-in Spark SQL
expressions, so they run inside whole-stage code generation on the JVM."""
