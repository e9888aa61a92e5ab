"""Column builders. Each returns a ``Column`` and runs inside the JVM."""
