"""Column expressions: native Spark functions composed into business rules.

Nothing here runs Python per row; every helper returns a ``Column`` that
Catalyst compiles into whole-stage generated code.
"""
