"""The command-line runner finds jobs by name."""

import pytest

from geocluster.__main__ import find_job
from geocluster.plans.clustering import kmeans_chord
from geocluster.streaming.device_stream import stream_density_grid


def test_finds_jobs_in_plans_and_streaming():
    assert find_job("kmeans_chord") is kmeans_chord
    assert find_job("stream_density_grid") is stream_density_grid


@pytest.mark.parametrize("name", ["nope", "read_table", "_table_stream", "assign_nearest"])
def test_rejects_other_names(name):
    with pytest.raises(SystemExit):
        find_job(name)
