"""Context managers for overriding Spark configuration and injecting storage failures in tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import SparkSession

from duebook.sources.files import HadoopFolder


class Outage(OSError):
    """A storage failure injected by a test."""


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def outage(at_publication: int = 1, published: bool = False) -> Iterator[None]:
    """Fail the block's n-th commit once all its files are written: just before it takes effect, or just after if `published`."""
    original_create_text = HadoopFolder.create_text
    call_counter = count(1)

    def flaky_create_text(folder: HadoopFolder, name: str, text: str) -> None:
        should_fail = next(call_counter) == at_publication
        if published or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise Outage

    with patch.object(HadoopFolder, "create_text", flaky_create_text):
        yield
