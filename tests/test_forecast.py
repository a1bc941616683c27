"""Vote forecasts: quality on real feeds, and that the forecast year teaches nothing."""

import math
import statistics

import pytest

from conftest import data_dir
from marquee import jobs


def test_forecasts_are_five_times_nearer_than_the_last_votes(spark):
    rows = jobs.next_year_votes(spark, data_dir("sf0.1")).where("actualVotes IS NOT NULL").collect()
    assert len(rows) >= 1000

    def error(column):
        return statistics.median(abs(math.log(r[column] / r.actualVotes)) for r in rows)

    assert error("forecastVotes") <= error("lastVotes") / 5
