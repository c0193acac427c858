"""The command line lists every job with its one-line description and rejects unknown jobs."""

from __future__ import annotations

import pytest

from alignkit.__main__ import main
from alignkit.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in JOBS:
        assert name in out


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--tables", "/nowhere"])
