"""User-facing exceptions that identify the input to fix."""


class FlightlensError(Exception):
    """Base class for errors caused by invalid input."""


class MissingInputError(FlightlensError, FileNotFoundError):
    """Raised when a required table, file or saved model does not exist."""


class MissingColumnError(FlightlensError, ValueError):
    """Raised when a table is missing a required column."""


class TrainingDataError(FlightlensError, ValueError):
    """Raised when a model cannot be fitted to the training data, for example because it has only one class."""
