"""Extractive summaries of reviews and books, built on the sentence vectors."""
