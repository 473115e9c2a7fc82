"""Listing history, guest performers and quality of matches against plain statements of their rules."""

import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trackreel.functions.names import name_key, performers
from trackreel.operators.history import track_listing_history
from trackreel.operators.linkage import LINK_COLUMNS
from trackreel.plans.pipeline import Pipeline
from trackreel.sources.raw import read_raw


def standing_listings(tracks, arrivals):
    """Every period of every song, by replaying the arrivals."""
    first = {}
    for a in arrivals:
        first[a.src_line] = min(a.arrived_at, first.get(a.src_line, a.arrived_at))
    songs = {}
    for t in tracks:
        if t.src_line in first:
            songs.setdefault((t.track_name, t.artist), {})[t.src_line] = (first[t.src_line], t)
    periods = []
    for song, lines in songs.items():
        found = []
        for now in sorted({at for at, _ in lines.values()}):
            there = [t for at, t in lines.values() if at <= now]
            best = max(there, key=lambda t: (t.popularity is not None, t.popularity or 0, -t.src_line))
            if not found or found[-1][1] != best.src_line:
                found.append((now, best.src_line, best.id, best.popularity))
        ends = [p[0] for p in found[1:]] + [None]
        periods += [(*song, i, p[0], end, *p[1:]) for i, (p, end) in enumerate(zip(found, ends), 1)]
    return periods


def test_history_equals_a_replay_of_the_arrivals(spark, odd_dir):
    from trackreel.operators.cleaning import clean_tracks, valid_tracks

    raw, arrivals = read_raw(spark, odd_dir, "tracks"), read_raw(spark, odd_dir, "track_arrivals")
    history = track_listing_history(raw, arrivals)
    got = Counter(map(tuple, history.collect()))
    want = Counter(standing_listings(valid_tracks(raw).collect(), arrivals.collect()))
    assert got == want and max(r[2] for r in got) > 1
    arrived = clean_tracks(raw.join(arrivals, "src_line", "left_semi")).select("src_line")
    last = history.where("valid_to is null").select("src_line")
    assert last.exceptAll(arrived).count() == arrived.exceptAll(last).count() == 0
    again = track_listing_history(raw.orderBy("id").unionByName(raw), arrivals.unionByName(arrivals))
    assert Counter(map(tuple, again.collect())) == got


def plain_key(name):
    kept = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] in "LN" or c.isspace())
    return " ".join(kept.split()).lower()


def plain_performers(artist, track_name):
    def parts(text):
        out = []
        for piece in text.split(","):
            out.append([])
            for word in piece.split():
                if word.lower() in ("&", "feat.", "ft.", "featuring"):
                    out.append([])
                else:
                    out[-1].append(word)
        return [" ".join(p) for p in out]

    guests = re.findall(r"\(((?:feat\.|ft\.|featuring)[^)]*)\)", track_name, re.IGNORECASE)
    return [artist, *parts(artist), *(p for g in guests for p in parts(g))]


@pytest.mark.parametrize(
    "artist, track, keys",
    [
        ("Zoë & A.J. Corvin", "Song", {"zoe aj corvin", "zoe", "aj corvin"}),
        ("X Feat. Y,Z", "Song (Ft. Ünal Şen & Q) (Live)", {"x feat yz", "x", "y", "z", "unal sen", "q"}),
        ("Featuring", "feat. Nobody", {"featuring"}),
        ("AC&DC", "(not feat. W)", {"acdc"}),
        ("Δημήτρης", "(featuring がく)", {"δημητρης", "かく"}),
        ("!!!", "x", set()),
    ],
)
def test_performers(spark, artist, track, keys):
    row = spark.createDataFrame([(artist, track)], "artist string, track_name string")
    names = row.select(F.explode(performers("artist", "track_name")).alias("name")).select(name_key("name").alias("k"))
    assert {r.k for r in names.collect()} - {""} == keys


def test_guest_candidates_equal_brute_force(spark, odd_dir):
    p = Pipeline.for_data(spark, odd_dir)
    links = p.guest_links()
    assert links.columns == LINK_COLUMNS and links.count() > 0
    people = {}
    for c in p.credits().select("primaryName", "nconst", "known_pos").collect():
        people.setdefault(plain_key(c.primaryName or ""), []).append((c.nconst, c.known_pos))
    known = {tuple(r) for r in p.link_candidates().select("track_line", "nconst", "known_pos").collect()}
    want = set()
    for t in p.clean_tracks().collect():
        for key in {plain_key(x) for x in plain_performers(t.artist, t.track_name)} - {""}:
            want |= {(t.src_line, *person) for person in people.get(key, [])}
    candidates = spark.read.parquet(p.store.completed()["guest_candidates"]).select("track_line", "nconst", "known_pos")
    assert Counter(map(tuple, candidates.collect())) == Counter(want - known)
