"""Column-name normalisation.

Feed headers arrive in every style (``release_year``, ``IMDB Rating``,
``Runtime (min)``, ``startYear``).  Every layer uses lowerCamelCase names, so
headers are converted once, when a file is read.  The rule is idempotent:
a name that already looks like lowerCamelCase is kept as it is.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word of a header name; everything between words is dropped.
WORD = "[A-Za-z0-9]+"


def lower_camel(name: str) -> str:
    """The words of a name joined in lowerCamelCase.

    ``release_year`` -> ``releaseYear``, ``IMDB Rating`` -> ``imdbRating``,
    ``Runtime (min)`` -> ``runtimeMin``.  A single word that starts with a
    small letter or a digit, such as ``startYear``, stays.  A name without
    words is only stripped.
    """
    bare = name.strip()
    words = re.findall(WORD, bare)
    if not words or (words == [bare] and not bare[0].isupper()):
        return bare
    return words[0].lower() + "".join(map(str.capitalize, words[1:]))


def lower_camel_col(name: Column) -> Column:
    """The same conversion as :func:`lower_camel` for header names that are
    data, as a Spark expression."""
    bare = F.regexp_replace(name, r"^\s+|\s+$", "")
    words = F.regexp_extract_all(bare, F.lit(WORD), F.lit(0))
    capitalised = F.replace(F.initcap(F.array_join(words, " ")), F.lit(" "), F.lit(""))
    first = F.length(F.get(words, 0))
    joined = F.concat(F.lower(F.get(words, 0)), F.substr(capitalised, first + 1))
    stays = (F.size(words) == 0) | bare.rlike("^[a-z0-9][A-Za-z0-9]*$")
    return F.when(stays, bare).otherwise(joined)
