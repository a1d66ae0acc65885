"""Column expressions: cell cleaning, classifiers, list and rounding helpers.

Everything here builds native Spark expressions, so it stays inside
whole-stage code generation; nothing runs Python per row.
"""
