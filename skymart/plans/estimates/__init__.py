"""Approximate queries using sketches and samples, trading a small, known error for much lower compute cost."""
