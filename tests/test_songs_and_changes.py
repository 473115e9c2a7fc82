"""Songs, soundtrack albums, namesakes, the change log and rating drivers against plain statements."""

import os
import re
import time

import numpy as np
import pytest

from trackreel.operators import graph
from trackreel.plans import drivers

WORDS = {"acoustic", "edit", "feat", "featuring", "ft", "live", "remaster", "remastered", "remix", "version"}


def plain_song(name):
    holds = lambda text: not WORDS.isdisjoint(re.split(r"[\W_]+", text.lower()))
    while True:
        note = name[name.rfind("(") :] if name.endswith(")") and "(" in name else ""
        if not holds(note):
            note = name[name.rfind(" - ") :] if " - " in name else ""
        rest = name[: len(name) - len(note)].strip()
        if not note or not holds(note) or not rest:
            return name
        name = rest


NAMES = [
    "Song (Live) - Remastered 2011", "Song - Live (Paris)", "(Live)", "Alive (Deliver)", "A - B - C (Feat. X (Y))",
    "A - Remix - Edit", "One (Acoustic) (Part 2)", "Song ( Live", "Song - 2011_Remix ", " - Live", "X (LIVE) (VERSION) - Edit",
]  # made up for the test


def test_components_of_odd_graphs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100), (101, 100), (7, 7), (200, 200), (60, 61), (61, 60), (62, 60)]
    got = graph.components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 0 for i in range(41)} | {100: 100, 101: 100, 200: 200, 60: 60, 61: 60, 62: 60}
    assert {r.node: r.root for r in got} == want and len(got) == len(want)
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0
