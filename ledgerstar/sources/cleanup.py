"""Clearing out table states that nobody needs any more.

Each commit is one state of all tables.  It is needed while it is the latest one, if it
was so at some moment of the span to look back on, and as long as a run that was staged
from it has not finished.  A data folder can go once no needed commit lists it.
"""

from __future__ import annotations

import datetime as dt

from ledgerstar.sources.store import PART, Journal, TableStore


def unneeded_commits(store: TableStore, since: dt.datetime) -> list[int]:
    """Commits replaced by ``since`` (UTC) from which no unfinished run was staged.

    A commit whose successor has no time, as early versions wrote them, counts as needed.
    """
    begun = {staged.get("begun") for staged in Journal(store).unfinished()}
    numbers = store.log.numbers()
    replaced = {n: store.log.read(after).get("time") for n, after in zip(numbers, numbers[1:])}
    return [n for n, time in replaced.items()
            if time and dt.datetime.fromisoformat(time) <= since and n not in begun]


def _folders(store: TableStore, numbers: list[int]) -> set[str]:
    return {path for n in numbers for table in store.log.read(n)["tables"].values()
            for _, path in table["parts"] if path.startswith(f"{store.root}/")}


def clean_up(store: TableStore, since: dt.datetime, delete: bool = False) -> list[str]:
    """The data folders that only unneeded commits list; with ``delete`` they are deleted.

    Only folders that ``store`` has written itself are ever deleted.  Those of earlier
    processes, which this one cannot vouch for, are still in a list made afterwards, for
    whoever looks after the storage.  Tables taken over from elsewhere are never listed.
    """
    unneeded = unneeded_commits(store, since)
    needed = [n for n in store.log.numbers() if n not in set(unneeded)]
    free = [p for p in sorted(_folders(store, unneeded) - _folders(store, needed))
            if store.log.exists(p)]
    if delete:
        for path in free:
            if path.rsplit(f"/{PART}=", 1)[0] in store.made:
                store.log.remove(path)
    return free
