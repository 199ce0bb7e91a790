"""Operators that prepare web text for language-model training, and the jobs that run them."""
