"""Exceptions raised by jobs."""


class JobError(Exception):
    """Base class for expected job failures."""


class DataContractError(JobError):
    """Input data is missing a required column or violates a data contract rule."""


class LayerIntegrityError(JobError):
    """A layer would lose applicants, keep the person key or hold an unresolved outcome."""


class LeakageError(JobError):
    """Model development would use a holdout year or a column that is not allowed as a feature."""


class ModelNotFoundError(JobError):
    """There is no frozen model at the given place."""


class ModelIntegrityError(JobError):
    """A model does not match its metadata or its registered version."""


class InconsistentReportsError(JobError):
    """A published monitoring report differs from its regenerated version."""


class SizeLimitError(JobError):
    """An object that must fit in a single process, such as a model, exceeds the size limit."""
