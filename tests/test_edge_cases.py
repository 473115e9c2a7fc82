"""Boundary rules on small hand-built deliveries.

All names, titles and ids below are made up for the tests.
"""

import pytest

from trackreel.operators import quality
from trackreel.plans.pipeline import Pipeline
from trackreel.plans.warehouse import refresh
from trackreel.sources.raw import PEOPLE_SCHEMA, RATINGS_SCHEMA, TITLES_SCHEMA, TRACKS_SCHEMA


def track(line, name, artist, date="2019-05-01", pop=50, dur=3.0, album="Some Album"):
    return (name, artist, album, date, pop, f"url/{line}", f"id{line}", dur, line)


def title(line, tconst, primary, kind="movie", year="2020", genres="Drama", original=None, adult="0"):
    return (tconst, kind, primary, original if original is not None else primary, adult, year, None, "90", genres, line)


def rating(line, tconst, avg="8.0", votes="100"):
    return (tconst, avg, votes, line)


def person(line, nconst, name, known, prof="music_artist", birth="1980", death=None):
    return (nconst, name, birth, death, prof, known, line)


def build(spark, tmp_path, tracks, titles, ratings, people):
    raw = {
        "tracks": spark.createDataFrame(tracks, TRACKS_SCHEMA),
        "titles": spark.createDataFrame(titles, TITLES_SCHEMA),
        "ratings": spark.createDataFrame(ratings, RATINGS_SCHEMA),
        "people": spark.createDataFrame(people, PEOPLE_SCHEMA),
    }
    return Pipeline(spark, root=str(tmp_path / "wh"), raw=raw)


@pytest.fixture
def empty_catalogue():
    return [title(1, "tt0000001", "Placeholder")], [rating(1, "tt0000001")], [person(1, "nm0000001", "Nobody", "")]


def test_track_rules(spark, tmp_path, empty_catalogue):
    tracks = [
        track(1, "Short", "A", dur=0.99), track(2, "One", "A", dur=1.0), track(3, "Fifteen", "A", dur=15.0),
        track(4, "Long", "A", dur=15.01), track(5, "None", "A", dur=None),
        track(6, "same song", "the band", pop=40), track(7, "SAME SONG", "The Band", pop=90),
        track(8, "  Padded\t", " the band ", pop=None, album=None),
        track(9, "tie", "x", pop=70), track(10, "Tie", "X", pop=70),
        track(11, "Missing", None), track(12, "d", "x", date=None),
    ]
    p = build(spark, tmp_path, tracks, *empty_catalogue)
    got = {(r.track_name, r.artist): r for r in p.clean_tracks().collect()}
    assert set(got) == {("One", "A"), ("Fifteen", "A"), ("Same Song", "The Band"), ("Padded", "The Band"), ("Tie", "X")}
    assert got[("Same Song", "The Band")].popularity == 90
    assert got[("Padded", "The Band")].album == "Nan"
    assert got[("Tie", "X")].src_line == 9
    reasons = {r.src_line: r.reason for r in p.cleaning_rejects().where("source = 'tracks'").collect()}
    assert reasons == {1: "duration_range", 4: "duration_range", 5: "missing_field", 6: "duplicate",
                       10: "duplicate", 11: "missing_field", 12: "missing_field"}


def test_title_rating_and_people_rules(spark, tmp_path):
    titles = [
        title(1, "tt0000001", "kept series", kind="  tvSeries\t", year="1990", genres=None),
        title(2, "tt0000002", "too old", year="1989"), title(3, "tt0000003", "short one", kind="short"),
        title(4, "tt0000004", "junk year", year="20O4"), title(5, "tt0000005", "decimal year", year="2004.0"),
        title(6, "tt0000006", "first line junk", year="TBD"), title(7, "tt0000006", "later good", year="2001"),
    ]
    ratings = [
        rating(1, "tt0000001", "0", "10"), rating(2, "tt0000002", "10", "10"), rating(3, "tt0000003", "10.1"),
        rating(4, "tt0000004", "8", "9"), rating(5, "tt0000005", "7,5"), rating(6, "tt0000009", "x"),
        rating(7, "tt0000009", "9.0"), rating(8, "tt0000010", "9.9", "120.0"),
    ]
    people = [
        person(1, "nm1", "a", "", prof="actor, Producer"), person(2, "nm2", "b", "", prof="executive_producer"),
        person(3, "nm3", "c", "", prof=None), person(4, "nm4", "d", "", birth="1940"),
        person(5, "nm5", "e", "", birth="1941"), person(6, "nm6", "f", "", birth=None),
        person(7, "nm7", "g", "", birth=None, death="2001"), person(8, "nm8", "h", None, prof="soundtrack,"),
    ]
    p = build(spark, tmp_path, [track(1, "x", "y")], titles, ratings, people)
    t = {r.tconst: r for r in p.clean_titles().collect()}
    assert set(t) == {"tt0000001", "tt0000005"}
    assert t["tt0000001"].titleType == "tvseries" and t["tt0000001"].genres == "Unknown"
    assert t["tt0000005"].startYear == 2004
    r = {x.tconst: x for x in p.clean_ratings().collect()}
    assert set(r) == {"tt0000001", "tt0000002", "tt0000010"}
    assert r["tt0000010"].numVotes == 120
    people_kept = {x.nconst: x for x in p.clean_people().collect()}
    assert set(people_kept) == {"nm1", "nm5", "nm6", "nm8"}
    assert people_kept["nm8"].knownForTitles == ""


def test_linkage_rules(spark, tmp_path):
    titles = [
        title(1, "tt0000001", "It", year="2020"),
        title(2, "tt0000002", "The Idol", year="2019"),
        title(3, "tt0000003", "Soundtrack Title", year="2020"),
        title(4, "tt0000004", "Zzz", year="2019", original="Qqq"),
    ]
    ratings = [rating(i, f"tt000000{i}") for i in range(1, 5)]
    people = [
        person(1, "nm0000001", "A.J. Corvin", "tt0000001,tt0000002,tt0000003"),
        person(2, "nm0000002", "Ŝŭ", "tt0000004"),
        person(3, "nm0000003", "Ωμέγα", "tt0000004"),
    ]
    tracks = [
        track(1, "Little", "A.J. Corvin", date="2020-12-31"),
        track(2, "The Hills", "A.J. Corvin", date="2019"),
        track(3, "Other", "AJ Corvin", date="2020", album="Soundtrack Title (Original Soundtrack)"),
        track(4, "The Idol", "A.J. Corvin", date="2020-01"),
        track(5, "Qq", "Ŝŭ"),
    ]
    p = build(spark, tmp_path, tracks, titles, ratings, people)
    inc = {(r.track_name, r.artist, r.tconst) for r in p.inclusion_matches().collect()}
    assert ("Little", "A.J. Corvin", "tt0000001") in inc
    assert ("Other", "Aj Corvin", "tt0000003") in inc
    assert not any(t == "The Idol" and c == "tt0000002" for t, _, c in inc)  # released a year late
    fz = {(r.track_name, r.tconst): r for r in p.fuzzy_matches().collect()}
    assert fz[("The Hills", "tt0000002")].fuzzy_score == 80.0
    assert fz[("The Hills", "tt0000002")].confidence == "high"
    # Names without ASCII letters never pair with each other.
    assert not [r for r in p.link_candidates().collect() if r.artist == "Ŝŭ"]
    # Exact names still join; a name found only through the matching key
    # ("Aj Corvin") reaches neither the artist dimension nor the fact.
    artists = {r.artist_name for r in p.dim_artist().collect()}
    assert artists == {"A.J. Corvin", "Ŝŭ"}
    fact = p.fact_track_title().collect()
    assert fact and all(r.key_artist == 1 for r in fact)


def test_linkage_options(spark, tmp_path):
    from trackreel.plans.pipeline import LinkOptions

    titles = [title(1, "tt0000001", "Zzz", year="2020", original="Qqq")]
    ratings = [rating(1, "tt0000001")]
    people = [person(1, "nm0000001", "Ωμέγα", "tt0000001")]
    tracks = [track(1, "Zz Top", "Ŝŭ", date="2019")]
    raw = {
        "tracks": spark.createDataFrame(tracks, TRACKS_SCHEMA),
        "titles": spark.createDataFrame(titles, TITLES_SCHEMA),
        "ratings": spark.createDataFrame(ratings, RATINGS_SCHEMA),
        "people": spark.createDataFrame(people, PEOPLE_SCHEMA),
    }
    root = str(tmp_path / "opts")
    default = Pipeline(spark, root=root, raw=raw)
    assert default.link_candidates().count() == 0
    paired = Pipeline(spark, root=root, raw=raw, options=LinkOptions(match_empty_key=True, fuzzy_threshold=40.0))
    assert paired.root != default.root
    (cand,) = paired.link_candidates().collect()
    assert cand.artist_key == ""
    assert [r.fuzzy_score for r in paired.fuzzy_matches().collect()] == [80.0]


def test_partial_dates_option(spark, tmp_path):
    from trackreel.plans.pipeline import LinkOptions

    titles = [title(1, "tt0000001", "Harbor", year="2020")]
    ratings = [rating(1, "tt0000001")]
    people = [person(1, "nm0000001", "Lena Vox", "tt0000001")]
    tracks = [track(1, "Harbor Song", "Lena Vox", date="2019"), track(2, "Harbor Night", "Lena Vox", date="2020-02-03")]
    raw = {
        "tracks": spark.createDataFrame(tracks, TRACKS_SCHEMA),
        "titles": spark.createDataFrame(titles, TITLES_SCHEMA),
        "ratings": spark.createDataFrame(ratings, RATINGS_SCHEMA),
        "people": spark.createDataFrame(people, PEOPLE_SCHEMA),
    }
    root = str(tmp_path / "dates")
    keep = {r.track_name for r in Pipeline(spark, root=root, raw=raw).inclusion_matches().collect()}
    drop = Pipeline(spark, root=root, raw=raw, options=LinkOptions(partial_dates="drop"))
    assert keep == {"Harbor Song", "Harbor Night"}
    assert {r.track_name for r in drop.inclusion_matches().collect()} == {"Harbor Night"}


def test_dimensions_need_only_the_first_track_of_an_artist(spark, tmp_path):
    """Three tracks and three credits of one name make three joined rows, not nine; ties go to the first line."""
    tracks = [track(4, "Late", "Ann", pop=60), track(2, "Early", "Ann", pop=60), track(3, "Unknown", "Ann", pop=None),
              track(5, "Top", "Bo", pop=90), track(6, "Other", "Cy")]
    titles = [title(1, "tt0000001", "One", genres="Drama"), title(2, "tt0000002", "Two", genres="Music,Drama")]
    people = [person(1, "nm0000001", "Ann", "tt0000001,tt0000002"), person(2, "nm0000002", "Ann", "tt0000001", birth="1990"),
              person(3, "nm0000003", "Bo", "tt0000002")]
    p = build(spark, tmp_path, tracks, titles, [rating(1, "tt0000001"), rating(2, "tt0000002")], people)
    p.build_all()
    joined = [(r.artist, r.track_line, r.tconst) for r in p.first_tracks_exact().collect()]
    assert sorted(joined) == [("Ann", 2, "tt0000001"), ("Ann", 2, "tt0000001"), ("Ann", 2, "tt0000002"), ("Bo", 5, "tt0000002")]
    assert {(r.key_artist, r.artist_name, r.birth_year) for r in p.dim_artist().collect()} == {(1, "Ann", 1990), (2, "Bo", 1980)}
    assert {r.key_track: r.track_name for r in p.dim_track().collect()} == {1: "Top", 2: "Early", 3: "Late", 4: "Unknown"}
    assert {r.key_title: r.key_artist for r in p.dim_title().collect()} == {"tt0000001": 1, "tt0000002": 2}
    assert {r.key_genre: r.genre for r in p.dim_genre().collect()} == {1: "Music", 2: "Drama"}
