"""Persist the settings that a job's state depends on alongside that state, and validate them on resume."""

from __future__ import annotations

import json
from dataclasses import asdict

from tidetally.storage import SharedPath

# State format version assumed for folders created before the version was recorded.
INITIAL_STATE_FORMAT = 1


class ChangedSettings(ValueError):
    """Raised when a job resumes from a folder whose state was written with different settings."""


def load_pinned_settings(folder: SharedPath, section: str) -> dict:
    """Return the settings saved by ``pin_settings``, or an empty dict if there are none."""
    file = folder / f"settings/{section}.json"
    return json.loads(file.read_text()) if file.exists() else {}


def pin_settings(
    folder: SharedPath,
    section: str,
    state_format: int = INITIAL_STATE_FORMAT,
    **settings,
) -> None:
    """Save ``settings`` when a job's folder is first used, and reject different settings on later runs.

    ``section`` names a group of settings owned by one component of the job. Values must be JSON-serializable
    or dataclasses of such values. Increment ``state_format`` when the state layout changes.
    """
    requested = json.loads(
        json.dumps({"state_format": state_format, **settings}, default=asdict)
    )
    file = folder / f"settings/{section}.json"
    if is_pinned := file.exists():
        pinned = json.loads(file.read_text())
    else:
        pinned = (
            requested | {"state_format": INITIAL_STATE_FORMAT}
            if (folder / "checkpoint").exists()
            else requested
        )
    mismatches = [
        f"{name} was {pinned.get(name)!r} and is now {requested.get(name)!r}"
        for name in sorted(pinned | requested)
        if pinned.get(name) != requested.get(name)
    ]
    if mismatches:
        raise ChangedSettings(
            f"cannot resume from {folder}: {'; '.join(mismatches)}. Use a new folder."
        )
    if not is_pinned:
        file.write_text(json.dumps(requested))
