"""Fault injection helpers for crash recovery tests."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from lakestar.sources.tables import Manifest, Table


@contextmanager
def stopped_before_publishing(table: Table) -> Iterator[None]:
    """Inject and expect a failure after the job writes new files for ``table`` but before it publishes them."""
    original_publish = Table._publish

    def publish_or_fail(self: Table, manifest: Manifest) -> None:
        if self.path == table.path:
            raise RuntimeError("stopped by the test")
        original_publish(self, manifest)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_publish", publish_or_fail)
        yield
