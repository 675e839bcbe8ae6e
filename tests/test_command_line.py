"""Job parameters given on the command line."""

from __future__ import annotations

import datetime as dt

import pytest

from channelscope import jobs
from channelscope.__main__ import job_parameters


def test_values_take_the_type_of_the_default():
    assert job_parameters(jobs.extract_raw_table, ["run_date=2024-12-19"]) == {"run_date": dt.date(2024, 12, 19)}
    assert job_parameters(jobs.dash_monthly_revenue, ["cpm=2"]) == {"cpm": 2.0}
    assert job_parameters(jobs.dash_top_viewed_videos, ["k=5"]) == {"k": 5}


def test_unknown_parameters_are_refused():
    with pytest.raises(ValueError, match="no parameter 'k'"):
        job_parameters(jobs.mart_date, ["k=5"])
