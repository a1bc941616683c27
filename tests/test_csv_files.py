"""Every CSV file is read by its own header, whatever its name."""

import itertools

import pytest

from marquee.functions.names import lower_camel, lower_camel_col


def test_names_as_data_and_as_text_agree(spark):
    names = ["release_year", " IMDB Rating ", "Runtime (min)", "startYear", "2nd value", "URL", "aBC d", "--", "", "x", "É a"]
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    assert [r[0] for r in frame.select(lower_camel_col(frame.name)).collect()] == list(map(lower_camel, names))
    assert list(map(lower_camel, names[:6])) == ["releaseYear", "imdbRating", "runtimeMin", "startYear", "2ndValue", "url"]
