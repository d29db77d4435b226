"""Retail churn analytics on Apache Spark, from raw invoice lines to scored customers."""

from ebbline.errors import InsufficientData, SchemaMismatch, StageFailed
from ebbline.rules import ChurnPolicy, CleaningRules
from ebbline.session import build_session

__all__ = [
    "ChurnPolicy",
    "CleaningRules",
    "InsufficientData",
    "SchemaMismatch",
    "StageFailed",
    "build_session",
]
