"""Composed jobs over the landed inputs."""
