"""Column expressions: lenient typing, masking, text scrubbing and keyed pseudonyms."""
