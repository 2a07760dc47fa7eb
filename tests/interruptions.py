"""Inject a failure after a chosen write to test recovery from partial output on restart."""

from contextlib import contextmanager

import pytest

from templatelens.sources.daily_log import DailyLog
from templatelens.sources.store import Table


@contextmanager
def stopped_after_writing(table_name):
    """Fail the enclosed job after its first write to ``table_name`` and assert that it raises."""

    def inject_failure(write_fn):
        def write_then_fail(table, *args):
            result = write_fn(table, *args)
            if table.path.endswith(f"/{table_name}"):
                raise RuntimeError("stopped on purpose")
            return result

        return write_then_fail

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", inject_failure(Table._write))
        patch.setattr(DailyLog, "append", inject_failure(DailyLog.append))
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
