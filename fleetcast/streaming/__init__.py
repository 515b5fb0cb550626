"""Structured Streaming jobs: continuous features, serving monitors and retraining on arrival.

Every job keeps its progress in a checkpoint folder and writes results
keyed by micro-batch or by row key, so a restart after a failure neither
loses nor repeats an arrival.
"""
