"""The command-line runner finds the jobs, reads their parameters and runs one."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from listingkit.__main__ import jobs, main, parameters
from listingkit.plans import search_jobs


def test_jobs_are_found():
    assert {"find_in_location", "batch_ranked_search", "stream_apply_changes", "bulk_load_city"} <= set(jobs())


@pytest.mark.parametrize("settings", [["colour=red"], ["text"]])
def test_unknown_parameters_are_refused(settings):
    with pytest.raises(SystemExit):
        main(["find_in_location", "/nowhere", "--set", *settings])


def test_missing_parameters_are_refused():
    with pytest.raises(SystemExit):
        main(["change_stored_documents", "/nowhere"])


def test_runs_one_job_to_parquet(spark, data_dir, tmp_path):
    folder, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "hits")
    main(["search_boolean", folder, "--set", "any_of=noodle", "--set", "none_of=", "--out", out])
    got = sorted(spark.read.parquet(out).collect())
    assert got and got == sorted(search_jobs.search_term(spark, folder, "noodle").collect())
