"""Exceptions for user-actionable errors."""


class CardsiftError(Exception):
    """Base class for cardsift errors. The CLI reports these without a traceback."""


class MissingColumnsError(CardsiftError, ValueError):
    """A table is missing required columns."""

    def __init__(self, missing: list[str]):
        self.missing = sorted(missing)
        super().__init__(f"Missing required columns: {', '.join(self.missing)}")


class NotStoredError(CardsiftError, LookupError):
    """A table or model was read before any job had written it."""


class InsufficientDataError(CardsiftError, ValueError):
    """A period has no rows, or too few classes, for training or scoring."""


class CheckFailedError(CardsiftError):
    """A command completed, but the data failed validation."""


class DeliveryRejectedError(CheckFailedError):
    """None of the files in a delivery could be loaded."""
