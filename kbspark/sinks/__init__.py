"""Writers. Every write is keyed by a path, a run id or a version, so repeating it is safe."""
