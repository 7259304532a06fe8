"""Find and redact personal data: generators propose spans, and boosted trees decide which of them to keep.

A corpus is worked on with built-in functions only, each text within its own row, so nothing is shuffled.
"""

from hpcledger.llm.pii.examples import made_up_examples
from hpcledger.llm.pii.model import SpanModel, fit_span_model
from hpcledger.llm.pii.redaction import redact, with_personal_spans

__all__ = [
    "SpanModel",
    "fit_span_model",
    "made_up_examples",
    "redact",
    "with_personal_spans",
]
