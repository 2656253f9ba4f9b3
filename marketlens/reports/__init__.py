"""Read-only reports. Each is a DataFrame transformation with a `(spark, source)` entry point that reads its inputs."""
