"""Trained models that complement the static rules. Training and scoring both run on Spark."""
