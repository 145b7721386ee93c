"""Finding and redacting personal data. Texts are scanned by built-in functions only.

`candidates` proposes spans and describes them, `boosting` scores them, and `detector` learns from
annotated texts, such as those of `examples`, which spans to redact.
"""
