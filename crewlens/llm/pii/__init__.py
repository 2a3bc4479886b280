"""PII detection and redaction using only Spark expressions and MLlib.

Regexes generate candidate spans, which may overlap. Candidates in four strict formats are always accepted. Boosted
trees classify the rest by format and context, using per-kind thresholds calibrated on held-out examples.
"""
