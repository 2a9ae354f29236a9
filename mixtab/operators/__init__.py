"""Operators: vocabularies, encoding, logistic fits, scoring, evaluation and tuning."""
