"""Column expressions: cleaning rules, similarity scores, phonetic codes and
repeatable random draws."""
