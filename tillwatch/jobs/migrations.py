"""Versioned schema migrations for upgrading and downgrading a store."""

import logging
from datetime import UTC, datetime

from tillwatch.sources.store import Store

log = logging.getLogger(__name__)

# Revisions in order, mapped to the tables each one adds.
REVISIONS = {
    "base": (),
    "001": ("raw_transactions", "predictions"),
    "002": ("drift_reports",),
}
BASE, *_, NEWEST_REVISION = REVISIONS


def current_revision(store: Store) -> str:
    """Return the last recorded revision, or the base revision for a new store."""
    record_file = (store.root / "revisions").last_match("*.json")
    return record_file.read_json()["revision"] if record_file else BASE


def migrate(store: Store, target: str = NEWEST_REVISION) -> list[str]:
    """Upgrade or downgrade the store to `target` and return the revision reached at each step.

    Upgrading creates each revision's missing tables. Downgrading drops each revision's tables
    and their data, newest first. A revision is recorded only after its step completes, so an
    interrupted migration can be resumed by rerunning it.
    """
    if target not in REVISIONS:
        raise ValueError(f"The revision must be one of {', '.join(REVISIONS)}")
    revisions, reached = list(REVISIONS), []
    current_idx = revisions.index(current_revision(store))
    target_idx = revisions.index(target)
    while current_idx != target_idx:
        if current_idx < target_idx:
            current_idx += 1
            for name in REVISIONS[revisions[current_idx]]:
                store.table(name).create()
        else:
            for name in REVISIONS[revisions[current_idx]]:
                store.table(name).drop()
            current_idx -= 1
        _record_revision(store, revisions[current_idx])
        reached.append(revisions[current_idx])
    return reached


def _record_revision(store: Store, revision: str) -> None:
    revisions_dir = store.root / "revisions"
    record_file = revisions_dir / f"{len(revisions_dir.matches('*.json')) + 1:06d}.json"
    record_file.write_json(
        {"revision": revision, "reached_at": datetime.now(UTC).isoformat()}
    )
    log.info("Reached revision %s", revision)
