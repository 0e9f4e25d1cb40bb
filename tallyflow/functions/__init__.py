"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation, except the two Arrow-batched helpers in
``frames`` (float32 frame decoding) and ``json_view`` (JSON structure).
"""
