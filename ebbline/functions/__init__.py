"""Column expressions. All of them are composed of Spark built-ins and run in the JVM."""
