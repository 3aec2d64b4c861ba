"""Student, teacher, course and enrollment search, and access control for private notes."""
