"""Exceptions raised by payspark before a Spark job starts, or in place of an opaque failure."""


class PaysparkError(Exception):
    """Base class of all payspark errors."""


class MissingColumnsError(PaysparkError):
    """Mapped columns are absent from the input; all of them are named at once."""

    def __init__(self, columns):
        self.columns = sorted(columns)
        super().__init__("missing mapped columns: " + ", ".join(self.columns))


class UnknownCastError(PaysparkError):
    """A column is mapped to a type that text cannot be cast to."""

    def __init__(self, column, type_name):
        super().__init__(f"cannot cast {column} to {type_name}")


class DatasetNotFoundError(PaysparkError):
    """The dataset path does not exist."""

    def __init__(self, path):
        self.path = path
        super().__init__(f"dataset not found: {path}")


class ModelNotFoundError(PaysparkError):
    """No saved model exists at the path."""

    def __init__(self, path):
        self.path = path
        super().__init__(f"no saved model at: {path}")


class ModelNotSavedError(PaysparkError):
    """The model could not be written to the path."""

    def __init__(self, path):
        self.path = path
        super().__init__(f"model not saved to: {path}")


class OneValuedColumnError(PaysparkError):
    """A categorical column holds a single label, so it cannot be one-hot encoded."""

    def __init__(self, columns):
        self.columns = sorted(columns)
        super().__init__("categorical columns with a single label: " + ", ".join(self.columns))


class EmptyTrainingSetError(PaysparkError):
    """There are no usable rows to fit on."""


class LookupTooLargeError(PaysparkError):
    """A lookup table meant to be small holds more rows than its stated bound."""

    def __init__(self, name, bound):
        super().__init__(f"{name} holds more than {bound} rows; refusing to collect it")


class ConfigurationError(PaysparkError):
    """The Spark session lacks a setting that the job needs."""
