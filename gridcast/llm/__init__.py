"""Preparation of training text: language, copies, benchmark leaks, mixing, personal data, tokens."""
