"""Per-species failure reporting and isolation for pipeline stages."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

logger = logging.getLogger(__name__)

# Fallback code for errors that no stage handles explicitly.
UNEXPECTED_ERROR_CATEGORY = "other"


class Failure(NamedTuple):
    """A machine-readable error code and the underlying error message, if any."""

    code: str
    message: str | None = None

    @classmethod
    def of(cls, code: str, error: Exception) -> "Failure":
        """Create a failure from an exception, stripping any Java stack trace from its message."""
        return cls(
            code, " ".join(str(error).partition("\n\tat ")[0].split()) or repr(error)
        )


def one_by_one(
    work: Callable[[list[str]], object], species: Sequence[str]
) -> dict[str, Failure]:
    """Run ``work`` separately for each species and return the failures by species."""
    failures = {}
    for label in species:
        try:
            work([label])
        except Exception as error:
            failures[label] = Failure.of(UNEXPECTED_ERROR_CATEGORY, error)
    return failures


def run_with_failure_isolation(
    work: Callable[[list[str]], object], species: Sequence[str]
) -> dict[str, Failure]:
    """Run atomic ``work`` for all species in one batch, retrying each separately if it fails."""
    try:
        work(list(species))
    except Exception as error:
        logger.warning(
            "Trying each species alone: %s",
            Failure.of(UNEXPECTED_ERROR_CATEGORY, error).message,
        )
        return one_by_one(work, species)
    return {}
