"""Column expressions for numbers, vectors, polynomial terms and calendar periods.

Expressions repeated per input, term or weight are built as SQL strings. Spark parses a string in
one call, whereas each ``Column`` operation takes several JVM calls, and a model needs hundreds.
"""
