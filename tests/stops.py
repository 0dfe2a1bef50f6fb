"""Inject a failure part-way through a job to simulate a driver crash."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from shelfsift.sinks.versions import PreparedWrite


@contextmanager
def stopping_before(table_name, nth_write=1):
    """Inject and expect a failure after a table's files are written but before they are published."""
    original_publish = PreparedWrite.publish
    writes = []

    def publish_or_fail(write):
        if table_name in write.table.folder.path.split("/"):
            writes.append(write)
            if len(writes) == nth_write:
                raise RuntimeError("stopped on purpose")
        return original_publish(write)

    with patch.object(PreparedWrite, "publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
