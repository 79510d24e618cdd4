"""Exception and warning types that callers can handle individually."""


class ModelyardError(Exception):
    """Base class for modelyard exceptions."""


class UnknownRunError(ModelyardError, LookupError):
    """No run, parameter or saved model has the requested id."""


class DeletedExperimentError(ModelyardError):
    """The experiment is deleted and cannot accept new runs."""


class ParameterConflictError(ModelyardError):
    """The run already has a different value for the parameter or tag."""


class DatasetExistsError(ModelyardError, FileExistsError):
    """The dataset already exists and cannot be overwritten."""


class MissingDatasetError(ModelyardError, FileNotFoundError):
    """The dataset or table is missing its schema or was not fully written."""


class MismatchedRunsError(ModelyardError):
    """A classifier or dataset was made with another feature model than the one it is used with."""


class InvalidRowsError(ModelyardError, ValueError):
    """The input contains invalid rows, and the caller did not allow skipping them."""


class NoRowsError(ModelyardError, ValueError):
    """There are no rows to fit a model on."""


class TooLargeError(ModelyardError, ValueError):
    """An object that must fit in a single process, such as a model, exceeds its size limit."""


class ConvergenceWarning(UserWarning):
    """Training stopped before converging. The result is the best solution found so far."""
