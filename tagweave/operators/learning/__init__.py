"""Models trained on tag co-occurrence. Each model is represented as a table of arbitrary size."""
