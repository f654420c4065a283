"""The settings of a deployment, read from a TOML file. ``settings.example.toml`` shows them all."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from string import Template

from barflow.functions.times import MARKET_ZONE
from barflow.plans.gold_loads import RETRY_DELAY_SECONDS
from barflow.plans.retention import RETENTION_HOURS
from barflow.sources.endpoints import RECORDS_PER_BATCH, Endpoint


class SettingsError(ValueError):
    """Raised when the settings are incomplete or invalid for the command."""


@dataclass(frozen=True)
class Settings:
    """Deployment settings. Tables are stored under ``lake`` unless overridden in ``endpoints``."""

    lake: str
    zone: str = MARKET_ZONE
    table_format: str = "parquet"
    interval: str = "10 minutes"
    records_per_batch: int = RECORDS_PER_BATCH
    retry_delay_seconds: float = RETRY_DELAY_SECONDS
    retention_hours: int = RETENTION_HOURS
    extra_fields: Mapping[str, str] = field(default_factory=dict)
    endpoints: Mapping[str, Endpoint] = field(default_factory=dict)
    spark: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str | None = None, lake: str | None = None) -> "Settings":
        """Load settings from a file, expanding ``${NAME}`` environment variables in options."""
        try:
            config = tomllib.loads(Path(path).read_text()) if path else {}
            config["spark"] = _expand_env_vars(config.get("spark", {}))
            config["endpoints"] = {
                name: Endpoint(
                    **spec | {"options": _expand_env_vars(spec.get("options", {}))}
                )
                for name, spec in config.get("endpoints", {}).items()
            }
            return cls(**config | ({"lake": lake} if lake else {}))
        except KeyError as error:
            raise SettingsError(
                f"The environment variable {error} is not set"
            ) from error
        except (OSError, TypeError, ValueError) as error:
            raise SettingsError(f"Cannot use the settings: {error}") from error

    def endpoint(self, name: str) -> Endpoint:
        """Return the named source or sink, defaulting to a directory in the lake."""
        return self.endpoints.get(name) or Endpoint(f"{self.lake}/{name}")


def _expand_env_vars(options: Mapping[str, object]) -> dict[str, str]:
    return {
        key: Template(str(value)).substitute(os.environ)
        for key, value in options.items()
    }
