"""SparkSession creation and configuration helpers. The library itself works with any session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let Spark clean up the checkpoints that iterative jobs no longer reference.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in UTC with the web UI disabled, unless overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=_DEFAULTS | dict(settings or {})).getOrCreate()


def resolve_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return `defaults`, overridden by any values explicitly set on the session."""
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply `defaults` to the session without overriding explicitly set values.

    The settings are not restored, because a lazily evaluated plan needs them at execution time.
    """
    for key, value in resolve_settings(spark, defaults).items():
        spark.conf.set(key, value)


def get_size_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as `128m` in bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
