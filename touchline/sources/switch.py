"""All-or-nothing commit protocol for staged writes.

Each write is staged in its own folder under ``_writes``. A manifest of the renames that swap the old files for the new
ones is then published atomically. That is the commit point: any caller that finds it completes the remaining renames.
"""

import json
import threading
import uuid
from collections.abc import Mapping, Sequence

from touchline.sources.folders import Folder

WRITES, PENDING = "_writes", "_pending"

_commit_lock = threading.RLock()
# Maps (table, latest version) to the entries this run created. Only covers versions written by this run.
_own_entries: dict[tuple[str, str], set[str]] = {}


class StagedWrite:
    """New files for one or more tables under a root folder, staged in ``new`` until they are committed."""

    def __init__(self, root: Folder):
        self._root, self.name = root, uuid.uuid4().hex
        self._home = f"{WRITES}/{self.name}"
        self.new, self._old = f"{self._home}/new", f"{self._home}/old"

    def switch_in(
        self, paths: Sequence[str], previous_versions: Mapping[str, str]
    ) -> None:
        """Commit the staged tables or table entries at ``paths``, given each table's previous version.

        Replaced files are deleted if this run created them. Files from earlier runs are retained in ``old``.
        """
        root, moves = self._root, []
        added = {
            table: set(root.names(f"{self.new}/{table}")) for table in previous_versions
        }
        for path in paths:
            archive_move, publish_move = (path, f"{self._old}/{path}"), (
                f"{self.new}/{path}",
                path,
            )
            moves += [
                move for move in (archive_move, publish_move) if root.holds(move[0])
            ]
        root.write_text(f"{self._home}/moves", json.dumps(moves))
        with _commit_lock:
            root.move(f"{self._home}/moves", f"{PENDING}/{self.name}")
            finish_pending_commits(root)

        paths_to_delete, all_owned = [], True
        for table, version in previous_versions.items():
            owned, replaced = _own_entries.pop((table, version), set()), set(
                root.names(f"{self._old}/{table}")
            )
            _own_entries[table, self.name] = owned - replaced | added[table]
            paths_to_delete += [
                f"{self._old}/{table}/{entry}" for entry in replaced & owned
            ]
            all_owned &= replaced <= owned
        for path in [self._home] if all_owned else paths_to_delete:
            root.discard(path)

    def abandon(self) -> None:
        """Abort the write and delete its uncommitted files."""
        self._root.discard(self._home)


def finish_pending_commits(root: Folder) -> None:
    """Roll pending commits forward by applying their remaining renames."""
    with _commit_lock:
        for write_id in root.names(PENDING):
            for source, target in json.loads(root.read_text(f"{PENDING}/{write_id}")):
                if not root.holds(target):
                    root.move(source, target)
            root.move(f"{PENDING}/{write_id}", f"{WRITES}/{write_id}/moves")
