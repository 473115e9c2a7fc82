"""Names compared across accents and scripts, and the performers that a credit text names."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trackreel.functions.text import WHITESPACE_CLASS, strip_text

# Executors may start in another directory than the driver, so this module
# travels with the UDF instead of being imported by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words that introduce a further performer. They stand between white space or ends of the text.
_AND = r"(?i:&|feat\.|ft\.|featuring)"
_BETWEEN_PERFORMERS = rf",|(?<=^|{WHITESPACE_CLASS}){_AND}(?={WHITESPACE_CLASS}|\z)"

# A part in round brackets that starts by introducing a guest.
_GUESTS = r"\(((?i:feat\.|ft\.|featuring)[^)]*)\)"


def _decompose(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFD", name), na_action="ignore")


_decomposed = F.pandas_udf(_decompose, StringType())


def name_key(name: Column | str) -> Column:
    """Letters and digits of any script without accents, in lower case, words one space apart.

    Canonical decomposition parts letters from their accents (``é`` becomes ``e`` and a mark);
    marks and punctuation are then deleted. The key of a name without letters and digits is empty.
    """
    plain = F.regexp_replace(_decomposed(name), rf"[^\p{{L}}\p{{Nd}}{WHITESPACE_CLASS[1:-1]}]", "")
    return F.lower(strip_text(F.regexp_replace(plain, f"{WHITESPACE_CLASS}+", " ")))


def performers(artist: Column | str, track_name: Column | str) -> Column:
    """All texts that may name a performer: the whole artist, its parts, and guests in the track name."""
    artist = F.col(artist) if isinstance(artist, str) else artist
    guests = F.flatten(F.transform(F.regexp_extract_all(track_name, F.lit(_GUESTS), 1), _parts))
    return F.array_distinct(F.concat(F.array(artist), _parts(artist), guests))


def _parts(credit: Column) -> Column:
    return F.split(credit, _BETWEEN_PERFORMERS, -1)
