"""Declared schemas, typed table loading, snapshot publishing and stream inputs."""
