"""Loader for the rule and settings files stored alongside the job's code."""

import json
from pathlib import Path
from typing import Any

try:
    import yaml
except ImportError:
    yaml = None


def read_definition(path: str | Path) -> dict[str, Any]:
    """Parse a JSON or YAML file. YAML requires PyYAML."""
    path = Path(path)
    text = path.read_text(encoding="utf-8")
    if path.suffix not in (".yml", ".yaml"):
        return json.loads(text)
    if yaml is None:
        raise ImportError(
            f"reading {path} needs PyYAML; the same document in JSON does not"
        )
    return yaml.safe_load(text)
