"""Exceptions raised by strata operators."""


class ColumnExistsError(ValueError):
    """An output column name is already taken (compared without case)."""


class SelfOverwriteError(ValueError):
    """A write would replace data that its own input is still reading."""


class FormatUnavailableError(RuntimeError):
    """The requested storage format has no connector in this session."""


class FormatMismatchError(ValueError):
    """Stored files are in another format than the one asked for."""


class SchemaMismatchError(ValueError):
    """Stored columns do not carry the declared names and types."""


class InvalidNameError(ValueError):
    """A schema, catalog or table name is not a plain identifier."""


class LayerFailedError(RuntimeError):
    """A layer of a refresh failed; later layers were not written."""

    def __init__(self, layer: str, cause: BaseException):
        super().__init__(f"layer {layer!r} failed: {cause}")
        self.layer = layer
        self.cause = cause
