"""A transaction log that tracks which data folders make up a table.

Spark writes rows to a new folder, which becomes visible to readers once a log entry with the next
version number references it. Only the put-if-absent of that entry has to be atomic, so this works
on object stores, and writers need only shared storage. Concurrency control is optimistic: a writer
that loses the race for a version checks the winning commit for conflicts and tries the next one.
"""

from __future__ import annotations

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from threading import Lock
from typing import NamedTuple

from salesloom.sources.files import FileStore

# Number of commits between full state snapshots, which limit how much log a reader must replay.
SNAPSHOT_INTERVAL = 50

# Wildcard that marks every partition of a table's history as hidden.
WHOLE_HISTORY = "*"


class CommitConflictError(RuntimeError):
    """A concurrent writer changed the state that a commit was based on. Rerun the job to fix it."""


class Part(NamedTuple):
    """A folder of data files that is added to or removed from a table atomically.

    Attributes:
        folder: Path relative to the table's data folder; the first segment identifies the write.
        batches: Names of the batches that its rows belong to.
        partition: Value of the table's first partition column, if any.
        register: Summary statistics, with the fields of ``schemas.BATCH_REGISTRY`` as strings.
        merged_to: Target file size it was compacted to, if any.
    """

    folder: str
    batches: Sequence[str] = ()
    partition: str = ""
    register: Sequence[Mapping[str, str | None]] = ()
    merged_to: int = 0


def get_write_folder(folder: str) -> str:
    """Return the top-level folder of the write that produced a part."""
    return folder.partition("/")[0]


@dataclass(frozen=True)
class Commit:
    """A single log entry, applied atomically.

    Attributes:
        kind: Human-readable operation name supplied by the job.
        added: Parts added to the table.
        dropped: Folders of the parts removed from the table.
        withdrawn: Parts, dropped or new, that remain readable outside the table.
        claimed: Batch names to mark as committed.
        released: Batch names that may be committed again.
        hidden: History partitions to exclude from the table.
        seen_hidden: Number of hidden partitions when the writer read the history.
        abandoned: Incomplete writes that must never be committed.
        cleared: Dropped folders that have been deleted from storage.
        at: Commit time in Unix epoch seconds.
    """

    kind: str
    added: Sequence[Part] = ()
    dropped: Sequence[str] = ()
    withdrawn: Sequence[Part] = ()
    claimed: Sequence[str] = ()
    released: Sequence[str] = ()
    hidden: Sequence[str] = ()
    seen_hidden: int = 0
    abandoned: Sequence[str] = ()
    cleared: Sequence[str] = ()
    at: float = 0.0


@dataclass(frozen=True)
class TableState:
    """Table state after ``version`` commits; ``retired`` maps folders to their removal time."""

    version: int = 0
    parts: Sequence[Part] = field(default_factory=list)
    withdrawn: Sequence[Part] = field(default_factory=list)
    batches: Sequence[str] = field(default_factory=list)
    hidden: Sequence[str] = field(default_factory=list)
    abandoned: Sequence[str] = field(default_factory=list)
    retired: Mapping[str, float] = field(default_factory=dict)

    def in_use(self) -> list[str]:
        """Return the folders that a new reader may open."""
        return [part.folder for part in (*self.parts, *self.withdrawn)]

    def check(self, commit: Commit) -> None:
        """Reject a commit that could lose rows, duplicate them or reference deleted files."""
        if missing_folders := set(commit.dropped) - {
            part.folder for part in self.parts
        }:
            raise CommitConflictError(
                f"{min(missing_folders)} has been replaced meanwhile"
            )
        if duplicate_batches := set(commit.claimed).intersection(self.batches):
            raise CommitConflictError(
                f"batch {min(duplicate_batches)} has been stored meanwhile"
            )
        if commit.hidden and commit.seen_hidden != len(self.hidden):
            raise CommitConflictError("the history has been taken over meanwhile")
        new_folders = {
            part.folder for part in (*commit.added, *commit.withdrawn)
        } - set(commit.dropped)
        if abandoned := set(map(get_write_folder, new_folders)).intersection(
            self.abandoned
        ):
            raise CommitConflictError(
                f"{min(abandoned)} took longer than the grace period and was cleared"
            )

    def after(self, commit: Commit) -> TableState:
        """Return the new state after applying a commit."""
        dropped, released, cleared = map(
            set, (commit.dropped, commit.released, commit.cleared)
        )
        replaced = dropped - {part.folder for part in commit.withdrawn}
        retired = {
            folder: retired_at
            for folder, retired_at in self.retired.items()
            if folder not in cleared
        }
        return TableState(
            version=self.version + 1,
            parts=[
                *(part for part in self.parts if part.folder not in dropped),
                *commit.added,
            ],
            withdrawn=[*self.withdrawn, *commit.withdrawn],
            batches=[
                *(name for name in self.batches if name not in released),
                *commit.claimed,
            ],
            hidden=[*self.hidden, *commit.hidden],
            abandoned=[*self.abandoned, *commit.abandoned],
            retired=retired | dict.fromkeys(sorted(replaced), commit.at),
        )


class CommitLog:
    """A log of versioned commits in a folder. Each instance caches the last state it read."""

    def __init__(self, file_store: FileStore, folder: str) -> None:
        self._files, self._folder = file_store, folder
        self._known: TableState | None = None
        self._lock = Lock()

    def state(self) -> TableState:
        """Replay any new commits and return the current table state."""
        with self._lock:
            state = self._known or self._latest_snapshot()
            while (
                payload := self._files.read(self._entry(state.version + 1))
            ) is not None:
                state = state.after(Commit(**_parse_entry(payload)))
            self._known = state
            return state

    def commit(self, commit: Commit) -> bool:
        """Append a commit to the log, or return False if all its batches are already committed."""
        payload = _serialize_entry(replace(commit, at=time.time()))
        failed_version = 0
        while True:
            state = self.state()
            if state.version < failed_version:
                raise OSError(f"could not create {self._entry(failed_version)}")
            if commit.claimed and set(commit.claimed).issubset(state.batches):
                return False
            state.check(commit)
            if self._files.create(self._entry(state.version + 1), payload):
                break
            failed_version = state.version + 1
        if (state.version + 1) % SNAPSHOT_INTERVAL == 0:
            state = self.state()
            self._files.create(
                self._entry(state.version, "snapshots"), _serialize_entry(state)
            )
        return True

    def _entry(self, version: int, subfolder: str = "changes") -> str:
        return f"{self._folder}/{subfolder}/{version:012d}.json"

    def _latest_snapshot(self) -> TableState:
        folder = f"{self._folder}/snapshots"
        names = [name for name in self._files.names(folder) if name.endswith(".json")]
        return (
            TableState(**_parse_entry(self._files.read(f"{folder}/{names[-1]}")))
            if names
            else TableState()
        )


def _serialize_entry(entry: Commit | TableState) -> str:
    return json.dumps({name: value for name, value in vars(entry).items() if value})


def _parse_entry(payload: str) -> dict:
    fields = json.loads(payload)
    part_list_keys = fields.keys() & {"added", "parts", "withdrawn"}
    return fields | {
        name: [Part(*part) for part in fields[name]] for name in part_list_keys
    }
