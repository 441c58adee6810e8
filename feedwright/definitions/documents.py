"""Load definitions from YAML files whose keys match the fields of ``Dataset`` and ``Report``."""

import pkgutil
import posixpath
from typing import Any

from feedwright.definitions.datasets import Dataset
from feedwright.definitions.reports import Report
from feedwright.storage.files import open_source

try:
    import yaml
except ImportError:
    yaml = None


def load_dataset(location: str) -> Dataset:
    """Load a dataset definition. Hooks are specified as ``package.module:function``."""
    config = _read_yaml(location)
    for hook in ("quality_hook", "transform_hook"):
        if config.get(hook):
            config[hook] = pkgutil.resolve_name(config[hook])
    return Dataset.from_dict(config)


def load_report(location: str) -> Report:
    """Load a report definition. ``query_file`` and ``table_template_file`` are SQL file paths relative to it."""
    config = _read_yaml(location)
    for setting in ("query", "table_template"):
        if file_name := config.pop(f"{setting}_file", None):
            config[setting] = _read_text(
                posixpath.join(posixpath.dirname(location), file_name)
            )
    return Report.from_dict(config)


def _read_yaml(location: str) -> dict[str, Any]:
    if yaml is None:
        raise RuntimeError(
            "Reading YAML definitions needs PyYAML: install feedwright[yaml]"
        )
    return yaml.safe_load(_read_text(location))


def _read_text(location: str) -> str:
    with open_source(location) as stream:
        return stream.read().decode()
