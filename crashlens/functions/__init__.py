"""Column-level building blocks: codebook labels and named predicates."""

from crashlens.functions import vocabulary

__all__ = ["vocabulary"]
