"""Training, persistence and inference for the vocabulary, topic and sentiment models."""
