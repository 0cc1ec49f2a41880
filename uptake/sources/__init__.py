"""Table readers, and fault-tolerant writers that keep an interrupted job from corrupting results."""
