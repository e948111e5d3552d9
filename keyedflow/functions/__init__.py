"""Column expressions: text decoding and tokenizing, binary payload codecs, JSON objects."""
