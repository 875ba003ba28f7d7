"""Import configuration."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from hashlib import sha256

from orderloom.functions.times import utc_now
from orderloom.operators.merge import CommitStamp
from orderloom.operators.validation import HOME_CURRENCY


@dataclass(frozen=True)
class ImportOptions:
    """Options that control how an import parses, validates and commits its input.

    Attributes:
        clock: the UTC timestamp for written rows. Defaults to the time of each commit.
        currency: the only accepted currency.
        enforce_limits: stop a file import at the first file with an id or SKU that is too long.
            A posted request with such a value always fails, without stopping later requests.
        free_form_dates: accept any common date format in files, not just the fixed formats.
        files_per_commit: commit after this many files, so that a failed run loses less work.
            By default all files are written in a single commit, which is fastest.
        id_secret: used to salt new ids, so that they cannot be derived from external ids.
        replace_orders: if a batch has a valid row for an order, delete that order's lines whose
            line numbers are absent from the batch. Unparseable records count as absent.
        archive: the location of the store's archive. Amending an archived order restores it to
            the live store.
    """

    clock: datetime | None = None
    currency: str = HOME_CURRENCY
    enforce_limits: bool = False
    free_form_dates: bool = False
    files_per_commit: int | None = None
    id_secret: str = field(default="", repr=False)
    replace_orders: bool = False
    archive: str | None = None

    def __post_init__(self) -> None:
        if self.files_per_commit is not None and self.files_per_commit < 1:
            raise ValueError("files_per_commit must be at least 1.")

    def stamp(self, commit_count: int) -> CommitStamp:
        """Return the next commit's timestamp and id salt, given the number of prior commits."""
        # The salt appears in query plans and logs, so it must not expose the secret.
        salt = sha256(f"{commit_count} {self.id_secret}".encode()).hexdigest()[:32]
        return CommitStamp(self.clock or utc_now(), salt)


DEFAULT_OPTIONS = ImportOptions()
