"""User-facing exceptions raised by jobs."""


class JobError(Exception):
    """Raised when a job cannot run as requested. The message explains what to change."""


class MissingInputError(JobError):
    """Raised when a required table, column or saved model is missing."""
