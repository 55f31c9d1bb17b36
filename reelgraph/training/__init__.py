"""Embedding training: loss, gradients, optimiser and training loops."""
