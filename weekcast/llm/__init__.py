"""Text-corpus operators: tokenising, extraction, scoring, de-duplication, search and mixing."""
