"""User-facing exceptions with actionable messages."""


class InputError(ValueError):
    """Raised when an input, output path or setting is invalid."""
