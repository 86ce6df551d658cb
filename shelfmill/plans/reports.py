"""Summary reports written alongside job output."""

import logging

from pyspark.sql import DataFrame

from shelfmill.sources.versioned import publish

_LOGGED_ROWS = 100

log = logging.getLogger(__name__)


def write_report(summary: DataFrame, output: str, name: str) -> DataFrame:
    """Write `summary` as the table `<output>/reports/<name>`, and log its first rows if INFO is enabled."""
    published = publish(summary, f"{output}/reports/{name}")
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s\n%s",
            name,
            published.limit(_LOGGED_ROWS).toPandas().to_string(index=False),
        )
    return published
