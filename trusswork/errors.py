"""Errors that callers are expected to handle."""


class RoundLimitExceeded(RuntimeError):
    """An iterative job did not converge within ``max_rounds`` and produced no result."""

    def __init__(self, operation: str, max_rounds: int) -> None:
        super().__init__(f"{operation} did not settle within max_rounds={max_rounds}")
        self.max_rounds = max_rounds


class ProgressMismatch(ValueError):
    """A directory contains saved state from a run with different settings or input."""
