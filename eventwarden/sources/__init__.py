"""Input table readers and idempotent writers that make reruns and restarts safe."""
