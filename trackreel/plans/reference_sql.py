"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the four raw tables registered as
views ``tracks``, ``titles``, ``ratings`` and ``people``.  They are written
independently of the Spark code, from the same rules, and serve as a check:
row-at-a-time windows instead of aggregations, regular expressions over
whole values, and explicit orderings for every "first" rule.  The
similarity scores use a bit-parallel LCS over 128-bit integers, so they
hold while the shorter string of every scored pair has at most 126
characters (title keys are far shorter).
"""

from __future__ import annotations

# Python's str.strip() white space, the cased-letter classes and the plain
# decimal numeral, as RE2 patterns.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _strip(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean(e: str) -> str:
    runs = f"regexp_extract_all({_strip(e)}, '[{_CASED}]+|[^{_CASED}]+')"
    each = f"lambda x: CASE WHEN regexp_matches(x, '^[{_CASED}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END"
    return f"CASE WHEN {e} IS NOT NULL THEN array_to_string(list_transform({runs}, {each}), '') END"


def _num(e: str) -> str:
    return f"(CASE WHEN regexp_full_match({e}, '{_NUMBER}') THEN TRY_CAST({e} AS DOUBLE) END)"


def _int(e: str, kind: str = "INTEGER") -> str:
    return f"TRY_CAST(trunc({_num(e)}) AS {kind})"


def _key(e: str) -> str:
    return f"lower(trim(regexp_replace({e}, '[^a-zA-Z0-9 ]', '', 'g')))"


def _release_day(e: str) -> str:
    return f"""(CASE
        WHEN regexp_full_match({e}, '[0-9]{{4}}') AND {e} <> '0000' THEN make_date(CAST({e} AS INTEGER), 1, 1)
        WHEN regexp_full_match({e}, '[0-9]{{4}}-(0[1-9]|1[0-2])') AND substr({e}, 1, 4) <> '0000'
            THEN make_date(CAST(substr({e}, 1, 4) AS INTEGER), CAST(substr({e}, 6, 2) AS INTEGER), 1)
        WHEN regexp_full_match({e}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr({e}, 1, 4) <> '0000'
            THEN TRY_CAST({e} AS DATE)
        END)"""


_EXACT_ORDER = "popularity DESC NULLS LAST, track_line, person_line, known_pos"

PRELUDE = f"""
WITH
tracks_valid AS (
    SELECT {_clean('track_name')} AS track_name, {_clean('artist')} AS artist,
           coalesce({_clean('album')}, 'Nan') AS album, release_date, popularity, spotify_url, id,
           duration_min, src_line
    FROM tracks
    WHERE track_name IS NOT NULL AND artist IS NOT NULL AND release_date IS NOT NULL
      AND duration_min IS NOT NULL AND duration_min BETWEEN 1 AND 15
),
clean_tracks AS (
    SELECT track_name, artist, album, release_date, popularity, spotify_url, id, duration_min, src_line
    FROM (SELECT *, row_number() OVER (PARTITION BY track_name, artist
                                        ORDER BY popularity DESC NULLS LAST, src_line) AS rn
          FROM tracks_valid)
    WHERE rn = 1
),
titles_first AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY src_line) AS rn FROM titles) WHERE rn = 1
),
clean_titles AS (
    SELECT tconst, lower({_strip('titleType')}) AS titleType, {_clean('primaryTitle')} AS primaryTitle,
           {_clean('originalTitle')} AS originalTitle, isAdult, {_int('startYear')} AS startYear,
           {_int('endYear')} AS endYear, {_num('runtimeMinutes')} AS runtimeMinutes,
           {_clean("coalesce(genres, 'Unknown')")} AS genres, src_line
    FROM titles_first
    WHERE lower({_strip('titleType')}) IN ('movie', 'tvseries') AND {_num('startYear')} >= 1990
),
ratings_first AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY src_line) AS rn FROM ratings) WHERE rn = 1
),
clean_ratings AS (
    SELECT tconst, {_num('averageRating')} AS averageRating, {_int('numVotes', 'BIGINT')} AS numVotes, src_line
    FROM ratings_first
    WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
      AND {_num('averageRating')} BETWEEN 0 AND 10 AND {_num('numVotes')} >= 10
),
people_first AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY src_line) AS rn FROM people) WHERE rn = 1
),
clean_people AS (
    SELECT nconst, {_clean('primaryName')} AS primaryName, {_int('birthYear')} AS birthYear,
           {_int('deathYear')} AS deathYear, primaryProfession,
           replace(coalesce(knownForTitles, ''), ' ', '') AS knownForTitles, src_line
    FROM people_first
    WHERE primaryProfession IS NOT NULL
      AND len(list_intersect(list_transform(string_split(primaryProfession, ','), lambda t: lower({_strip('t')})),
                             ['soundtrack', 'music_artist', 'producer'])) > 0
      AND NOT ({_num('birthYear')} IS NULL AND {_num('deathYear')} IS NOT NULL)
      AND ({_num('birthYear')} IS NULL OR {_num('birthYear')} > 1940)
),
rated_titles AS (
    SELECT t.tconst, t.titleType, t.primaryTitle, t.originalTitle, t.isAdult, t.startYear, t.endYear,
           t.runtimeMinutes, t.genres, r.averageRating, r.numVotes
    FROM clean_titles t JOIN clean_ratings r ON t.tconst = r.tconst
),
known_for AS (
    SELECT nconst, primaryName, birthYear, deathYear, primaryProfession, src_line AS person_line,
           unnest(string_split(knownForTitles, ',')) AS token,
           CAST(generate_subscripts(string_split(knownForTitles, ','), 1) - 1 AS INTEGER) AS known_pos
    FROM clean_people
),
credits AS (
    SELECT k.nconst, k.primaryName, k.birthYear, k.deathYear, k.primaryProfession, k.person_line,
           k.known_pos, r.*
    FROM known_for k JOIN rated_titles r ON r.tconst = k.token
),
tracks_side AS (
    SELECT track_name, artist, album, release_date, popularity, spotify_url, id, duration_min,
           src_line AS track_line
    FROM clean_tracks
),
exact AS (
    SELECT t.*, c.* FROM tracks_side t JOIN credits c ON t.artist = c.primaryName
),
exact_ranked AS (
    SELECT *, row_number() OVER (ORDER BY {_EXACT_ORDER}) AS ord FROM exact
),
candidates AS (
    SELECT t.track_name, t.artist, t.album, t.release_date, t.popularity, t.track_line,
           {_key('t.artist')} AS artist_key, c.nconst, c.primaryName, c.person_line, c.known_pos,
           c.tconst, c.primaryTitle, c.originalTitle, c.startYear, c.averageRating, c.numVotes
    FROM tracks_side t JOIN credits c
      ON {_key('t.artist')} = {_key('c.primaryName')} AND {_key('t.artist')} <> ''
),
inclusion AS (
    SELECT track_line, nconst, known_pos, track_name, artist, primaryName, tconst, primaryTitle,
           release_date, startYear, popularity, averageRating, numVotes,
           'inclusion' AS match_type, CAST(NULL AS DOUBLE) AS fuzzy_score
    FROM candidates
    WHERE (contains(lower(track_name), lower(primaryTitle))
           OR contains(lower(track_name), lower(coalesce(originalTitle, 'Nan')))
           OR contains(lower(album), lower(primaryTitle))
           OR contains(lower(album), lower(coalesce(originalTitle, 'Nan'))))
      AND year({_release_day('release_date')}) <= startYear
),
combos AS (
    SELECT primaryName, birthYear, deathYear, min(ord) AS first_ord FROM exact_ranked GROUP BY ALL
),
dim_artist AS (
    SELECT CAST(row_number() OVER (ORDER BY primaryName) AS BIGINT) AS key_artist, primaryName AS artist_name,
           birthYear AS birth_year, deathYear AS death_year
    FROM (SELECT *, row_number() OVER (PARTITION BY primaryName ORDER BY birthYear DESC NULLS LAST, first_ord) AS rn
          FROM combos)
    WHERE rn = 1
),
dim_track AS (
    SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, track_line) AS BIGINT) AS key_track,
           track_name, duration_min AS duration_minutes, spotify_url, album,
           {_release_day('release_date')} AS release_date, a.key_artist
    FROM (SELECT DISTINCT track_name, duration_min, spotify_url, album, release_date, primaryName, popularity,
                          track_line FROM exact) e
    JOIN dim_artist a ON a.artist_name = e.primaryName
),
title_first AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY ord) AS rn FROM exact_ranked) WHERE rn = 1
),
dim_title AS (
    SELECT tconst AS key_title, primaryTitle AS title, originalTitle AS original_title,
           (TRY_CAST(trunc({_num('isAdult')}) AS BIGINT) <> 0) AS is_adult, runtimeMinutes AS runtime_minutes,
           lower(titleType) AS type, startYear AS start_year, endYear AS end_year, a.key_artist
    FROM title_first f JOIN dim_artist a ON a.artist_name = f.primaryName
),
title_genres AS (
    SELECT tconst, first_ord, {_clean('token')} AS genre, pos
    FROM (SELECT tconst, ord AS first_ord, unnest(string_split(genres, ',')) AS token,
                 generate_subscripts(string_split(genres, ','), 1) AS pos
          FROM title_first)
),
dim_genre AS (
    SELECT CAST(row_number() OVER (ORDER BY first_ord, pos) AS BIGINT) AS key_genre, genre
    FROM (SELECT genre, arg_min(first_ord, (first_ord, pos)) AS first_ord, arg_min(pos, (first_ord, pos)) AS pos
          FROM title_genres GROUP BY genre)
),
bridge_genre AS (
    SELECT DISTINCT g.tconst AS key_title, d.key_genre FROM title_genres g JOIN dim_genre d ON d.genre = g.genre
),
person_professions AS (
    SELECT primaryName, first_ord, {_clean('token')} AS profession, pos
    FROM (SELECT primaryName, min(ord) AS first_ord, primaryProfession FROM exact_ranked
          GROUP BY primaryName, primaryProfession) f,
         LATERAL (SELECT unnest(string_split(f.primaryProfession, ',')) AS token,
                         generate_subscripts(string_split(f.primaryProfession, ','), 1) AS pos)
),
dim_profession AS (
    SELECT CAST(row_number() OVER (ORDER BY first_ord, pos) AS BIGINT) AS key_profession, profession
    FROM (SELECT profession, arg_min(first_ord, (first_ord, pos)) AS first_ord, arg_min(pos, (first_ord, pos)) AS pos
          FROM person_professions WHERE profession <> '' GROUP BY profession)
),
bridge_profession AS (
    SELECT DISTINCT a.key_artist, d.key_profession
    FROM person_professions p
    JOIN dim_artist a ON a.artist_name = p.primaryName
    JOIN dim_profession d ON d.profession = p.profession
)
"""


def _reduce(masks_slice: str, pattern_len: str, ones: str) -> str:
    """LCS length from a slice of per-character masks (bit-parallel)."""
    step = f"lambda v, u: ((((v + (v & u)) | (v - (v & u))) & {ones}))"
    return f"({pattern_len} - bit_count(list_reduce({masks_slice}, {step}, {ones})))"


def _masks(pattern: str, text: str) -> str:
    """Bit mask of ``pattern`` positions for every character of ``text``."""
    bit = f"lambda j: CASE WHEN {pattern}[j + 1] = c THEN (1::HUGEINT << j) ELSE 0::HUGEINT END"
    return f"list_transform(string_split({text}, ''), lambda c: coalesce(list_sum(list_transform(range(length({pattern})), {bit})), 0::HUGEINT))"


def _ones(pattern: str) -> str:
    return f"((1::HUGEINT << length({pattern})) - 1)"


def _lcs(p: str, t: str) -> str:
    """LCS length; ``p`` is the shorter string (at most 126 characters)."""
    body = _reduce(_masks(p, t), f"length({p})", _ones(p))
    return f"(CASE WHEN length({p}) = 0 OR length({t}) = 0 THEN 0 ELSE {body} END)"


def _ratio(x: str, y: str) -> str:
    lcs = f"(CASE WHEN length({x}) <= length({y}) THEN {_lcs(x, y)} ELSE {_lcs(y, x)} END)"
    return f"(CASE WHEN length({x}) + length({y}) = 0 THEN 100.0 ELSE 200.0 * {lcs} / (length({x}) + length({y})) END)"


_WINDOW = _reduce("masks[i + 1:i + length(s)]", "length(s)", "ones")
_PREFIX = _reduce("masks[1:k]", "length(s)", "ones")
_SUFFIX = _reduce("masks[length(l) - k + 1:length(l)]", "length(s)", "ones")

SCORES = f"""
, scoring_candidates AS (
    SELECT *, {_key('track_name')} AS tk, {_key('primaryTitle')} AS pk, {_key("coalesce(originalTitle, 'Nan')")} AS ok
    FROM candidates
),
score_pairs AS (
    SELECT tk AS x, pk AS y FROM scoring_candidates UNION SELECT tk, ok FROM scoring_candidates
),
partial_orient AS (
    SELECT x, y, CASE WHEN length(x) <= length(y) THEN x ELSE y END AS s,
           CASE WHEN length(x) <= length(y) THEN y ELSE x END AS l
    FROM score_pairs
    UNION ALL
    SELECT x, y, y AS s, x AS l FROM score_pairs WHERE length(x) = length(y)
),
partial_masks AS (
    SELECT x, y, s, l, {_masks('s', 'l')} AS masks, {_ones('s')} AS ones
    FROM partial_orient WHERE length(s) > 0
),
partial_one AS (
    SELECT x, y, greatest(
        100.0 * list_max(list_transform(range(length(l) - length(s) + 1), lambda i: {_WINDOW})) / length(s),
        coalesce(list_max(list_transform(range(1, length(s)),
            lambda k: 200.0 * greatest({_PREFIX}, {_SUFFIX}) / (length(s) + k))), 0.0)
    ) AS score
    FROM partial_masks
),
partial_scores AS (
    SELECT p.x, p.y,
           CASE WHEN length(p.x) = 0 AND length(p.y) = 0 THEN 100.0
                WHEN length(p.x) = 0 OR length(p.y) = 0 THEN 0.0 ELSE max(o.score) END AS partial
    FROM score_pairs p LEFT JOIN partial_one o ON o.x = p.x AND o.y = p.y
    GROUP BY p.x, p.y
),
token_parts AS (
    SELECT x, y, wa, wb, list_sort(list_filter(wa, lambda w: list_contains(wb, w))) AS inter,
           list_sort(list_filter(wa, lambda w: NOT list_contains(wb, w))) AS ra,
           list_sort(list_filter(wb, lambda w: NOT list_contains(wa, w))) AS rb
    FROM (SELECT x, y, list_distinct(list_filter(string_split(x, ' '), lambda w: w <> '')) AS wa,
                 list_distinct(list_filter(string_split(y, ' '), lambda w: w <> '')) AS wb FROM score_pairs)
),
token_strings AS (
    SELECT x, y, len(wa) AS na, len(wb) AS nb, len(inter) AS ni, len(ra) AS nra, len(rb) AS nrb,
           array_to_string(inter, ' ') AS si, array_to_string(list_concat(inter, ra), ' ') AS sa,
           array_to_string(list_concat(inter, rb), ' ') AS sb
    FROM token_parts
),
token_scores AS (
    SELECT x, y, CASE WHEN na = 0 OR nb = 0 THEN 0.0
                      WHEN ni > 0 AND (nra = 0 OR nrb = 0) THEN 100.0
                      ELSE greatest({_ratio('si', 'sa')}, {_ratio('si', 'sb')}, {_ratio('sa', 'sb')}) END AS token_set
    FROM token_strings
),
pair_scores AS (
    SELECT p.x, p.y, p.partial, t.token_set FROM partial_scores p JOIN token_scores t ON t.x = p.x AND t.y = p.y
),
scored AS (
    SELECT c.*, sp.token_set AS token_set_primary, so.token_set AS token_set_original,
           sp.partial AS partial_primary, so.partial AS partial_original,
           greatest(sp.token_set, so.token_set, sp.partial, so.partial) AS fuzzy_score
    FROM scoring_candidates c
    JOIN pair_scores sp ON sp.x = c.tk AND sp.y = c.pk
    JOIN pair_scores so ON so.x = c.tk AND so.y = c.ok
)"""


def _q(body: str) -> str:
    return PRELUDE + body


CLEAN_TRACKS_SQL = _q("SELECT * FROM clean_tracks")
CLEAN_TITLES_SQL = _q("SELECT * FROM clean_titles")
CLEAN_RATINGS_SQL = _q("SELECT * FROM clean_ratings")
CLEAN_PEOPLE_SQL = _q("SELECT * FROM clean_people")
RATED_TITLES_SQL = _q("SELECT * FROM rated_titles")
CREDITS_SQL = _q("SELECT * FROM credits")
TRACKS_CREDITS_EXACT_SQL = _q("SELECT * FROM exact")
LINK_CANDIDATES_SQL = _q("SELECT * FROM candidates")
INCLUSION_MATCHES_SQL = _q("SELECT * FROM inclusion")
DIM_ARTIST_SQL = _q("SELECT * FROM dim_artist")
DIM_TRACK_SQL = _q("SELECT * FROM dim_track")
DIM_TITLE_SQL = _q("SELECT * FROM dim_title")
DIM_GENRE_SQL = _q("SELECT * FROM dim_genre")
DIM_PROFESSION_SQL = _q("SELECT * FROM dim_profession")
BRIDGE_GENRE_SQL = _q("SELECT * FROM bridge_genre")
BRIDGE_PROFESSION_SQL = _q("SELECT * FROM bridge_profession")
NAMESAKE_PEOPLE_SQL = _q("""
SELECT primaryName, count(DISTINCT nconst) AS people, min(birthYear) AS min_birth_year,
       max(birthYear) AS max_birth_year, count(*) FILTER (WHERE birthYear IS NULL) AS unknown_birth
FROM clean_people WHERE primaryName IS NOT NULL GROUP BY primaryName HAVING count(DISTINCT nconst) >= 2
""")
BLOCKING_KEY_SKEW_SQL = _q(f"""
SELECT t.artist_key, t.track_rows, c.credit_rows, t.track_rows * c.credit_rows AS pair_count,
       t.artist_key <> '' AS joined
FROM (SELECT {_key('artist')} AS artist_key, count(*) AS track_rows FROM clean_tracks GROUP BY 1) t
JOIN (SELECT {_key('primaryName')} AS artist_key, count(*) AS credit_rows FROM credits GROUP BY 1) c
  ON t.artist_key = c.artist_key
""")
TRACK_RELEASE_DATES_SQL = f"""
SELECT src_line, release_date,
       CASE WHEN day IS NULL THEN NULL
            WHEN length(release_date) = 4 THEN 'year' WHEN length(release_date) = 7 THEN 'month' ELSE 'day' END
           AS precision,
       day AS release_day, year(day) AS release_year
FROM (SELECT DISTINCT src_line, release_date, {_release_day('release_date')} AS day
      FROM tracks WHERE release_date IS NOT NULL)
"""
ARTIST_NAME_FORMS_SQL = f"""
SELECT source, raw_name, cleaned, {_key('cleaned')} AS match_key, occurrences
FROM (
    SELECT 'tracks' AS source, artist AS raw_name, {_clean('artist')} AS cleaned, count(*) AS occurrences
    FROM tracks WHERE artist IS NOT NULL GROUP BY artist
    UNION ALL
    SELECT 'people', primaryName, {_clean('primaryName')}, count(*)
    FROM people WHERE primaryName IS NOT NULL GROUP BY primaryName
)
"""

_TITLE_PASSES = f"(lower({_strip('titleType')}) IN ('movie', 'tvseries') AND coalesce({_num('startYear')} >= 1990, false))"
_RATING_PASSES = (
    f"(averageRating IS NOT NULL AND numVotes IS NOT NULL AND coalesce({_num('averageRating')} BETWEEN 0 AND 10, false)"
    f" AND coalesce({_num('numVotes')} >= 10, false))"
)
_PEOPLE_PASSES = (
    "(primaryProfession IS NOT NULL AND len(list_intersect(list_transform(string_split(primaryProfession, ','),"
    f" lambda t: lower({_strip('t')})), ['soundtrack', 'music_artist', 'producer'])) > 0"
    f" AND NOT ({_num('birthYear')} IS NULL AND {_num('deathYear')} IS NOT NULL)"
    f" AND ({_num('birthYear')} IS NULL OR {_num('birthYear')} > 1940))"
)


def _duplicate_keys(source: str, key: str, passes: str) -> str:
    return f"""
    SELECT '{source}' AS source, record_id, count(*) AS line_count, min(src_line) AS first_line,
           NOT arg_min(passes, src_line) AS first_rejected,
           (count(*) FILTER (WHERE passes) - CAST(arg_min(passes, src_line) AS BIGINT)) > 0 AS later_would_pass
    FROM (SELECT DISTINCT {key} AS record_id, src_line, {passes} AS passes FROM {source})
    GROUP BY record_id HAVING count(*) > 1"""


RAW_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    [
        _duplicate_keys("titles", "tconst", _TITLE_PASSES),
        _duplicate_keys("ratings", "tconst", _RATING_PASSES),
        _duplicate_keys("people", "nconst", _PEOPLE_PASSES),
    ]
)


def _keyed_rejects(source: str, key: str, reason: str) -> str:
    return f"""
    SELECT DISTINCT '{source}' AS source, src_line, {key} AS record_id,
           CASE WHEN src_line <> first_line THEN 'duplicate' ELSE {reason} END AS reason
    FROM (SELECT *, min(src_line) OVER (PARTITION BY {key}) AS first_line FROM {source})
    WHERE src_line <> first_line OR ({reason}) IS NOT NULL"""


_TITLE_REASON = (
    f"CASE WHEN lower({_strip('titleType')}) NOT IN ('movie', 'tvseries') THEN 'title_type' "
    f"WHEN NOT coalesce({_num('startYear')} >= 1990, false) THEN 'start_year' END"
)
_RATING_REASON = (
    "CASE WHEN tconst IS NULL OR averageRating IS NULL OR numVotes IS NULL THEN 'missing_field' "
    f"WHEN NOT coalesce({_num('averageRating')} BETWEEN 0 AND 10, false) THEN 'rating_range' "
    f"WHEN NOT coalesce({_num('numVotes')} >= 10, false) THEN 'min_votes' END"
)
_PEOPLE_REASON = (
    "CASE WHEN primaryProfession IS NULL OR len(list_intersect(list_transform(string_split(primaryProfession, ','),"
    f" lambda t: lower({_strip('t')})), ['soundtrack', 'music_artist', 'producer'])) = 0 THEN 'profession' "
    f"WHEN {_num('birthYear')} IS NULL AND {_num('deathYear')} IS NOT NULL THEN 'death_without_birth' "
    f"WHEN {_num('birthYear')} <= 1940 THEN 'born_before_1941' END"
)
_TRACK_REASON = (
    "CASE WHEN track_name IS NULL OR artist IS NULL OR release_date IS NULL OR duration_min IS NULL "
    "THEN 'missing_field' WHEN NOT (duration_min BETWEEN 1 AND 15) THEN 'duration_range' END"
)

CLEANING_REJECTS_SQL = _q(f"""
SELECT DISTINCT 'tracks' AS source, src_line, id AS record_id,
       coalesce({_TRACK_REASON}, 'duplicate') AS reason
FROM tracks
WHERE ({_TRACK_REASON}) IS NOT NULL OR src_line NOT IN (SELECT src_line FROM clean_tracks)
UNION ALL {_keyed_rejects("titles", "tconst", _TITLE_REASON)}
UNION ALL {_keyed_rejects("ratings", "tconst", _RATING_REASON)}
UNION ALL {_keyed_rejects("people", "nconst", _PEOPLE_REASON)}
""")

_PROFILE_BAD = {
    ("titles", "startYear"): "number", ("titles", "endYear"): "number", ("titles", "runtimeMinutes"): "number",
    ("ratings", "averageRating"): "number", ("ratings", "numVotes"): "number",
    ("people", "birthYear"): "number", ("people", "deathYear"): "number",
    ("titles", "isAdult"): "flag", ("tracks", "release_date"): "date",
}
_PROFILE_COLUMNS = {
    "tracks": ["track_name", "artist", "album", "release_date", "popularity", "spotify_url", "id", "duration_min", "src_line"],
    "titles": ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
               "runtimeMinutes", "genres", "src_line"],
    "ratings": ["tconst", "averageRating", "numVotes", "src_line"],
    "people": ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles", "src_line"],
}


def _bad_count(table: str, col: str) -> str:
    kind = _PROFILE_BAD.get((table, col))
    if kind == "number":
        return f"count(*) FILTER (WHERE {col} IS NOT NULL AND NOT regexp_full_match({col}, '{_NUMBER}'))"
    if kind == "flag":
        return f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN ('0', '1'))"
    if kind == "date":
        return f"count(*) FILTER (WHERE {col} IS NOT NULL AND {_release_day(col)} IS NULL)"
    return "0"


RAW_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count,
           count(*) FILTER (WHERE {col} IS NULL) AS null_count, count(DISTINCT {col}) AS distinct_count,
           CAST({_bad_count(table, col)} AS BIGINT) AS bad_count FROM {table}"""
    for table, cols in _PROFILE_COLUMNS.items()
    for col in cols
)

UNMATCHED_TRACK_ARTISTS_SQL = _q(f"""
SELECT t.artist, t.track_rows,
       CASE WHEN {_key('t.artist')} = '' THEN 'empty_key'
            WHEN {_key('t.artist')} NOT IN (SELECT {_key('primaryName')} FROM clean_people WHERE primaryName IS NOT NULL)
                THEN 'no_person'
            ELSE 'no_rated_title' END AS reason
FROM (SELECT artist, count(*) AS track_rows FROM clean_tracks GROUP BY artist) t
WHERE t.artist NOT IN (SELECT artist FROM candidates)
""")

NORMALIZATION_ONLY_ARTISTS_SQL = _q("""
SELECT c.artist, c.primaryName, count(*) AS candidate_rows,
       c.primaryName IN (SELECT artist_name FROM dim_artist) AS in_dim_artist
FROM candidates c WHERE c.artist <> c.primaryName GROUP BY c.artist, c.primaryName
""")


def _round_mean(col: str) -> str:
    """Exact mean rounded half away from zero to two decimals (non-negative values)."""
    scaled = f"sum(CAST(CAST({col} AS DECIMAL(38,10)) * 10000000000 AS HUGEINT))"
    n = f"count({col})"
    return f"(((2 * {scaled} + {n} * 100000000) // (2 * {n} * 100000000)) / 100.0)"


def _mean_at_least(col: str, bound: int) -> str:
    return f"(sum(CAST(CAST({col} AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)) >= {bound} * count({col}) * 10000000000)"


FACTS = f"""
, fuzzy AS (
    SELECT track_line, nconst, known_pos, track_name, artist, primaryName, tconst, primaryTitle, release_date,
           startYear, popularity, averageRating, numVotes, 'fuzzy' AS match_type, fuzzy_score,
           CASE WHEN fuzzy_score >= 70 THEN 'high' WHEN fuzzy_score >= 60 THEN 'medium' ELSE 'low' END AS confidence
    FROM scored WHERE fuzzy_score >= 50 AND year({_release_day('release_date')}) <= startYear
),
fuzzy_only AS (
    SELECT f.* FROM fuzzy f
    WHERE NOT EXISTS (SELECT 1 FROM inclusion i WHERE i.track_name = f.track_name AND i.artist = f.artist
                                                  AND i.primaryTitle = f.primaryTitle)
),
links AS (
    SELECT DISTINCT track_name, primaryName, tconst, popularity, averageRating, numVotes, fuzzy_score
    FROM (SELECT * EXCLUDE (match_type) FROM inclusion UNION ALL SELECT * EXCLUDE (match_type, confidence) FROM fuzzy_only)
    WHERE release_date IS NOT NULL AND startYear IS NOT NULL AND track_name IS NOT NULL AND primaryName IS NOT NULL
      AND tconst IS NOT NULL AND averageRating IS NOT NULL AND numVotes IS NOT NULL
),
fact AS (
    SELECT DISTINCT t.key_track, l.tconst AS key_title, a.key_artist, l.popularity, l.averageRating AS average_voting,
           l.numVotes AS number_of_votes, l.fuzzy_score AS fuzzy_match
    FROM links l
    JOIN dim_artist a ON a.artist_name = l.primaryName
    JOIN dim_track t ON t.track_name = l.track_name AND t.key_artist = a.key_artist
    JOIN dim_title ti ON ti.key_title = l.tconst
    WHERE year(t.release_date) <= ti.start_year
),
fact_name_lookup AS (
    SELECT DISTINCT t.key_track, l.tconst AS key_title, a.key_artist, l.popularity, l.averageRating AS average_voting,
           l.numVotes AS number_of_votes, l.fuzzy_score AS fuzzy_match
    FROM links l
    JOIN dim_artist a ON a.artist_name = l.primaryName
    JOIN dim_track t ON t.track_name = l.track_name
    JOIN dim_title ti ON ti.key_title = l.tconst
    WHERE year(t.release_date) <= ti.start_year
),
fact_genre AS (
    SELECT f.*, g.genre FROM fact f JOIN bridge_genre b ON b.key_title = f.key_title JOIN dim_genre g ON g.key_genre = b.key_genre
),
fact_profession AS (
    SELECT f.*, p.profession FROM fact f JOIN bridge_profession b ON b.key_artist = f.key_artist
    JOIN dim_profession p ON p.key_profession = b.key_profession
),
fact_wide AS (
    SELECT f.*, t.track_name, t.album, t.release_date, t.duration_minutes, ti.title, ti.type, ti.start_year,
           a.artist_name, a.birth_year
    FROM fact f JOIN dim_track t ON t.key_track = f.key_track JOIN dim_title ti ON ti.key_title = f.key_title
    JOIN dim_artist a ON a.key_artist = f.key_artist
)"""


def fact_query(body: str) -> str:
    """A query over the cleaned tables, matches, dimensions and the fact."""
    return PRELUDE + SCORES + FACTS + body


_BUCKET = ("CASE WHEN popularity >= 90 THEN 'Very High' WHEN popularity >= 80 THEN 'High' "
           "WHEN popularity >= 70 THEN 'Medium' ELSE 'Low' END")

CANDIDATE_PAIR_SCORES_SQL = fact_query(
    " SELECT track_line, nconst, known_pos, token_set_primary, token_set_original, partial_primary,"
    " partial_original, fuzzy_score FROM scored"
)
FUZZY_MATCHES_SQL = fact_query(" SELECT * FROM fuzzy")
FUZZY_ONLY_MATCHES_SQL = fact_query(" SELECT * FROM fuzzy_only")
LINK_TRACKS_TITLES_SQL = fact_query(" SELECT * FROM links")
MATCH_SUMMARY_SQL = fact_query(
    " SELECT (SELECT count(*) FROM inclusion) AS inclusion_rows, (SELECT count(*) FROM fuzzy_only) AS fuzzy_rows,"
    " (SELECT count(*) FROM links) AS final_rows"
)
FACT_TRACK_TITLE_SQL = fact_query(" SELECT * FROM fact")
FACT_TRACK_TITLE_NAME_LOOKUP_SQL = fact_query(" SELECT * FROM fact_name_lookup")
CONFIDENCE_BAND_COUNTS_SQL = fact_query("""
 SELECT confidence, count(*) AS match_rows, count(DISTINCT track_line) AS distinct_tracks,
        count(DISTINCT tconst) AS distinct_titles, min(fuzzy_score) AS min_score, max(fuzzy_score) AS max_score
 FROM fuzzy_only GROUP BY confidence""")
FUZZY_SCORE_HISTOGRAM_SQL = fact_query("""
 SELECT CAST(50 + 5 * floor((fuzzy_score - 50) / 5) AS INTEGER) AS band_low, count(*) AS matches
 FROM links GROUP BY 1""")
TITLE_MATCH_COVERAGE_SQL = fact_query("""
 SELECT r.titleType AS title_type, CAST(floor(r.startYear / 10) * 10 AS INTEGER) AS decade,
        count(DISTINCT r.tconst) AS rated_titles,
        count(DISTINCT CASE WHEN l.tconst IS NOT NULL THEN r.tconst END) AS linked_titles,
        round(count(DISTINCT CASE WHEN l.tconst IS NOT NULL THEN r.tconst END)::DOUBLE
              / count(DISTINCT r.tconst), 4) AS linked_share
 FROM rated_titles r LEFT JOIN (SELECT DISTINCT tconst FROM links) l ON l.tconst = r.tconst
 GROUP BY 1, 2""")
ARTISTS_HIGH_RATED_SQL = fact_query("""
 SELECT a.artist_name, count(DISTINCT f.key_title) AS high_rated_title_count
 FROM fact f JOIN dim_artist a ON a.key_artist = f.key_artist WHERE f.average_voting >= 8.0
 GROUP BY a.artist_name ORDER BY high_rated_title_count DESC, a.artist_name LIMIT 15""")
GENRE_VOTES_SQL = fact_query("""
 SELECT genre, count(*) AS title_count, sum(number_of_votes) AS total_votes FROM fact_genre
 GROUP BY genre ORDER BY total_votes DESC NULLS LAST, genre""")
ARTIST_AVG_RATING_SQL = fact_query(f"""
 SELECT a.artist_name, {_round_mean('f.average_voting')} AS avg_rating, count(*) AS title_count
 FROM fact f JOIN dim_artist a ON a.key_artist = f.key_artist GROUP BY a.artist_name
 HAVING count(*) >= 2 AND {_mean_at_least('f.average_voting', 7)}
 ORDER BY avg_rating DESC, a.artist_name""")
POPULAR_TRACK_TITLES_SQL = fact_query("""
 SELECT t.track_name, a.artist_name, t.release_date AS track_release_date, ti.title AS title_name,
        ti.start_year AS title_start_year, f.popularity, f.average_voting
 FROM fact f JOIN dim_track t ON t.key_track = f.key_track JOIN dim_title ti ON ti.key_title = f.key_title
 JOIN dim_artist a ON a.key_artist = f.key_artist WHERE f.popularity >= 85
 ORDER BY f.average_voting DESC, f.key_track, f.key_title, f.key_artist, f.popularity DESC LIMIT 50""")
POPULARITY_BUCKET_RATING_SQL = fact_query(f"""
 SELECT {_BUCKET} AS popularity_bucket, {_round_mean('average_voting')} AS avg_rating, count(*) AS track_count
 FROM fact GROUP BY 1 ORDER BY avg_rating DESC, popularity_bucket""")
PROFESSIONS_HIGH_RATED_SQL = fact_query("""
 SELECT profession, count(*) AS high_rated_count FROM fact_profession WHERE average_voting >= 8.0
 GROUP BY profession ORDER BY high_rated_count DESC, profession""")
TITLE_TYPE_RATING_SQL = fact_query(f"""
 SELECT ti.type AS title_type, count(DISTINCT f.key_track) AS track_count, {_round_mean('f.average_voting')} AS avg_rating
 FROM fact f JOIN dim_title ti ON ti.key_title = f.key_title GROUP BY ti.type ORDER BY track_count DESC, title_type""")
FACT_WIDE_VIEW_SQL = fact_query(" SELECT * FROM fact_wide")
FACT_BY_GENRE_SQL = fact_query(" SELECT * FROM fact_genre")
FACT_BY_PROFESSION_SQL = fact_query(" SELECT * FROM fact_profession")
GENRE_AVG_RATING_SQL = fact_query(f"""
 SELECT genre, count(*) AS fact_rows, count(DISTINCT key_title) AS distinct_titles,
        count(DISTINCT key_track) AS distinct_tracks, {_round_mean('average_voting')} AS avg_rating
 FROM fact_genre GROUP BY genre""")
PROFESSION_AVG_RATING_SQL = fact_query(f"""
 SELECT profession, count(*) AS fact_rows, count(DISTINCT key_artist) AS distinct_artists,
        {_round_mean('average_voting')} AS avg_rating
 FROM fact_profession GROUP BY profession""")
PROFESSION_GENRE_MATRIX_SQL = fact_query(f"""
 SELECT p.profession, g.genre, count(*) AS fact_rows, {_round_mean('p.average_voting')} AS avg_rating
 FROM fact_profession p JOIN fact_genre g
   ON g.key_track = p.key_track AND g.key_title = p.key_title AND g.key_artist = p.key_artist
  AND g.popularity IS NOT DISTINCT FROM p.popularity AND g.average_voting = p.average_voting
  AND g.number_of_votes IS NOT DISTINCT FROM p.number_of_votes AND g.fuzzy_match IS NOT DISTINCT FROM p.fuzzy_match
 GROUP BY p.profession, g.genre""")
RATING_HISTOGRAM_SQL = fact_query("""
 SELECT CAST(floor(average_voting) AS INTEGER) AS bin, count(*) AS fact_rows, count(DISTINCT key_title) AS distinct_titles
 FROM fact GROUP BY 1""")
RELEASE_GAP_DISTRIBUTION_SQL = fact_query("""
 SELECT CAST(start_year - year(release_date) AS INTEGER) AS gap_years, count(*) AS fact_rows,
        count(DISTINCT key_track) AS distinct_tracks FROM fact_wide GROUP BY 1""")
TITLE_TRACK_COUNTS_SQL = fact_query("""
 SELECT key_title, count(*) AS fact_rows, count(DISTINCT key_track) AS distinct_tracks,
        count(DISTINCT key_artist) AS distinct_artists, max(popularity) AS max_popularity FROM fact GROUP BY key_title""")
TYPE_BUCKET_ROLLUP_SQL = fact_query(f"""
 SELECT CASE WHEN GROUPING(type) = 1 THEN 'total' WHEN GROUPING(popularity_bucket) = 1 THEN 'type' ELSE 'detail' END AS level,
        type, popularity_bucket, count(*) AS fact_rows, {_round_mean('average_voting')} AS avg_rating
 FROM (SELECT f.*, ti.type, {_BUCKET} AS popularity_bucket FROM fact f JOIN dim_title ti ON ti.key_title = f.key_title)
 GROUP BY ROLLUP (type, popularity_bucket)""")
TOP_TRACKS_PER_TITLE_SQL = fact_query("""
 SELECT key_title, CAST(rank AS INTEGER) AS rank, key_track, track_name, popularity FROM (
   SELECT b.*, t.track_name, row_number() OVER (PARTITION BY b.key_title ORDER BY b.popularity DESC NULLS LAST, b.key_track) AS rank
   FROM (SELECT key_title, key_track, max(popularity) AS popularity FROM fact GROUP BY key_title, key_track) b
   JOIN dim_track t ON t.key_track = b.key_track)
 WHERE rank <= 3""")
TOP_TITLES_PER_ARTIST_SQL = fact_query("""
 SELECT artist_name, CAST(rank AS INTEGER) AS rank, key_title, title, average_voting FROM (
   SELECT b.*, ti.title, row_number() OVER (PARTITION BY b.artist_name ORDER BY b.average_voting DESC, b.key_title) AS rank
   FROM (SELECT a.artist_name, f.key_title, max(f.average_voting) AS average_voting
         FROM fact f JOIN dim_artist a ON a.key_artist = f.key_artist GROUP BY a.artist_name, f.key_title) b
   JOIN dim_title ti ON ti.key_title = b.key_title)
 WHERE rank <= 3""")
ARTIST_COLLABORATIONS_SQL = fact_query("""
 SELECT p.key_artist_a, p.key_artist_b, a.artist_name AS artist_a, b.artist_name AS artist_b, p.shared_titles
 FROM (SELECT x.key_artist AS key_artist_a, y.key_artist AS key_artist_b, count(*) AS shared_titles
       FROM (SELECT DISTINCT key_title, key_artist FROM fact) x
       JOIN (SELECT DISTINCT key_title, key_artist FROM fact) y ON x.key_title = y.key_title AND x.key_artist < y.key_artist
       GROUP BY 1, 2) p
 JOIN dim_artist a ON a.key_artist = p.key_artist_a JOIN dim_artist b ON b.key_artist = p.key_artist_b""")
GENRE_COOCCURRENCE_SQL = PRELUDE + """
 SELECT x.genre AS genre_a, y.genre AS genre_b, count(*) AS titles
 FROM (SELECT DISTINCT b.key_title, g.genre FROM bridge_genre b JOIN dim_genre g ON g.key_genre = b.key_genre) x
 JOIN (SELECT DISTINCT b.key_title, g.genre FROM bridge_genre b JOIN dim_genre g ON g.key_genre = b.key_genre) y
   ON x.key_title = y.key_title AND x.genre < y.genre
 GROUP BY 1, 2"""
CONFORM_FACT_FOR_LOAD_SQL = fact_query("""
 SELECT CAST(key_track AS VARCHAR) AS key_track, key_title, CAST(key_artist AS VARCHAR) AS key_artist,
        CAST(popularity AS INTEGER) AS popularity, CAST(average_voting AS DOUBLE) AS average_voting,
        CAST(number_of_votes AS DOUBLE) AS number_of_votes, CAST(fuzzy_match AS DOUBLE) AS fuzzy_match FROM fact""")


# The warehouse constraints: not-null columns, primary keys and foreign keys
# (child table, column, parent table, parent key), as the load target declares them.
_WAREHOUSE_CTE = {
    
    
}
_NOT_NULL = {
}
_KEYS = {
    
    
    
}
_FOREIGN = [
    
    
    
]


def _key_text(cols: list[str]) -> str:
    return "concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols) + ")"


def _key_groups(table: str) -> str:
    keys = _KEYS[table]
    null = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT {', '.join(keys)}, count(*) AS occurrences, ({null}) AS has_null "
            f"FROM {_WAREHOUSE_CTE[table]} GROUP BY {', '.join(keys)}")


def _orphans(child: str, col: str, parent: str, key: str) -> str:
    return (f"SELECT {col} AS value, count(*) AS child_rows FROM {_WAREHOUSE_CTE[child]} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {_WAREHOUSE_CTE[parent]} WHERE {key} IS NOT NULL) "
            f"GROUP BY {col}")


_REPORT = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 'not_null' AS \"check\", '{c}' AS columns, "
     f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {_WAREHOUSE_CTE[t]}"
     for t, cols in _NOT_NULL.items() for c in cols]
    + [f"SELECT '{t}', 'primary_key', '{','.join(k)}', coalesce(sum(occurrences) FILTER (WHERE occurrences > 1 OR has_null), 0) "
       f"FROM ({_key_groups(t)})" for t, k in _KEYS.items()]
    + [f"SELECT '{c}', 'foreign_key', '{col}', coalesce(sum(child_rows), 0) FROM ({_orphans(c, col, p, k)})"
       for c, col, p, k in _FOREIGN]
)

WAREHOUSE_CONSTRAINT_REPORT_SQL = fact_query(f" SELECT * FROM ({_REPORT})")
CHECK_NOT_NULL_SQL = fact_query(" SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_key_text(_KEYS[t])} AS row_key, '{c}' AS column_name "
    f"FROM {_WAREHOUSE_CTE[t]} WHERE {c} IS NULL" for t, cols in _NOT_NULL.items() for c in cols) + ")")
CHECK_PRIMARY_KEY_SQL = fact_query(" SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_key_text(k)} AS row_key, occurrences, has_null FROM ({_key_groups(t)}) "
    f"WHERE occurrences > 1 OR has_null" for t, k in _KEYS.items()) + ")")
CHECK_FOREIGN_KEY_SQL = fact_query(" SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{col}' AS column_name, CAST(value AS VARCHAR) AS value, child_rows "
    f"FROM ({_orphans(c, col, p, k)})" for c, col, p, k in _FOREIGN) + ")")
WAREHOUSE_REFRESH_SQL = fact_query(f"""
 SELECT r.table_name, n.row_count, CAST(r.violations AS BIGINT) AS violations,
        (SELECT sum(violations) FROM ({_REPORT})) = 0 AS written
 FROM (SELECT table_name, sum(violations) AS violations FROM ({_REPORT}) GROUP BY table_name) r
 JOIN (""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {cte}" for t, cte in _WAREHOUSE_CTE.items()) + """) n
   ON n.table_name = r.table_name""")


_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {cte}" for t, cte in _WAREHOUSE_CTE.items()
)
EXPORT_STAGE_CSV_SQL = fact_query(f"""
 SELECT 'matches' AS file_set, count(*) AS data_rows FROM links
 UNION ALL SELECT table_name, row_count FROM ({_ROW_COUNTS})""")
LOAD_WAREHOUSE_JDBC_SQL = fact_query(f"""
 SELECT table_name, CASE WHEN clean THEN row_count ELSE 0 END AS rows_loaded, violations, clean AS loaded
 FROM (SELECT r.table_name, n.row_count, CAST(r.violations AS BIGINT) AS violations,
              (SELECT sum(violations) FROM ({_REPORT})) = 0 AS clean
       FROM (SELECT table_name, sum(violations) AS violations FROM ({_REPORT}) GROUP BY table_name) r
       JOIN ({_ROW_COUNTS}) n ON n.table_name = r.table_name)""")
ARTIST_RATING_RANK_SQL = fact_query(f"""
 SELECT artist_name, fact_rows, avg_rating, CAST(dense_rank() OVER (ORDER BY exact_mean DESC) AS INTEGER) AS dense_rank
 FROM (SELECT a.artist_name, count(*) AS fact_rows, {_round_mean('f.average_voting')} AS avg_rating,
              CAST(sum(CAST(CAST(f.average_voting AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)) AS DOUBLE)
                / count(*) AS exact_mean
       FROM fact f JOIN dim_artist a ON a.key_artist = f.key_artist GROUP BY a.artist_name)""")


_UNBLOCKED_PAIRS = f"""
, track_texts AS (
    SELECT {_key('track_name')} AS track_text, src_line AS track_line, track_name, artist FROM clean_tracks
),
title_texts AS (
    SELECT {_key('primaryTitle')} AS title_text, {_key("coalesce(originalTitle, 'Nan')")} AS original_text, tconst, primaryTitle
    FROM rated_titles
),
track_words AS (
    SELECT track_text, list_distinct(list_filter(string_split(track_text, ' '), lambda w: w <> '')) AS wa
    FROM (SELECT DISTINCT track_text FROM track_texts)
),
title_words AS (
    SELECT title_text, original_text, list_distinct(list_filter(string_split(title_text, ' '), lambda w: w <> '')) AS wb
    FROM (SELECT DISTINCT title_text, original_text FROM title_texts)
),
word_pairs AS (
    SELECT DISTINCT track_text, wa, title_text, original_text, wb
    FROM (SELECT *, unnest(wa) AS w FROM track_words) JOIN (SELECT *, unnest(wb) AS w FROM title_words) USING (w)
),
unblocked_pairs AS (
    SELECT track_text AS track_name, title_text AS primaryTitle, original_text AS originalTitle, n_inter / n_union AS jaccard
    FROM (SELECT *, len(list_filter(wa, lambda w: list_contains(wb, w))) AS n_inter,
                 len(list_distinct(list_concat(wa, wb))) AS n_union
          FROM word_pairs)
    WHERE 2 * n_inter >= n_union
)"""
UNBLOCKED_FUZZY_LINKAGE_SQL = (
    PRELUDE + _UNBLOCKED_PAIRS + SCORES.replace("    FROM candidates\n", "    FROM unblocked_pairs\n")
    + """
 SELECT 'match' AS kind, track_name AS track_text, primaryTitle AS title_text, originalTitle AS original_text, jaccard,
        fuzzy_score, NULL AS track_line, NULL AS track_name, NULL AS artist, NULL AS tconst, NULL AS primaryTitle
 FROM scored
 UNION ALL SELECT 'track', track_text, NULL, NULL, NULL, NULL, track_line, track_name, artist, NULL, NULL FROM track_texts
 UNION ALL SELECT 'title', NULL, title_text, original_text, NULL, NULL, NULL, NULL, NULL, tconst, primaryTitle FROM title_texts"""
)


ARTIST_TITLE_COMPONENTS_SQL = fact_query("""
, artist_links AS (
    SELECT DISTINCT x.key_artist AS a, y.key_artist AS b FROM fact x JOIN fact y ON x.key_title = y.key_title
),
reach AS (
    SELECT * FROM (WITH RECURSIVE r(a, b) AS (
        SELECT a, b FROM artist_links
        UNION
        SELECT r.a, l.b FROM r JOIN artist_links l ON l.a = r.b
    ) SELECT * FROM r)
)
SELECT r.a AS key_artist, min(r.b) AS component, count(DISTINCT r.b) AS component_artists,
       (SELECT count(DISTINCT f.key_title) FROM fact f WHERE f.key_artist IN (SELECT b FROM reach r2 WHERE r2.a = r.a))
           AS component_titles
FROM reach r GROUP BY r.a""")

NAMESAKE_ENTITY_CLUSTERS_SQL = PRELUDE + f"""
, named AS (SELECT nconst, {_key('primaryName')} AS name_key, knownForTitles FROM clean_people WHERE primaryName IS NOT NULL),
person_tokens AS (
    SELECT nconst, name_key, token FROM (SELECT nconst, name_key, unnest(string_split(knownForTitles, ',')) AS token FROM named)
    WHERE name_key <> '' AND token <> ''
),
person_links AS (
    SELECT DISTINCT x.nconst AS a, y.nconst AS b FROM person_tokens x
    JOIN person_tokens y ON x.name_key = y.name_key AND x.token = y.token
),
reach AS (
    SELECT * FROM (WITH RECURSIVE r(a, b) AS (
        SELECT a, b FROM person_links
        UNION
        SELECT r.a, l.b FROM r JOIN person_links l ON l.a = r.b
    ) SELECT * FROM r)
)
SELECT n.nconst, coalesce(min(r.b), n.nconst) AS cluster, greatest(count(DISTINCT r.b), 1) AS cluster_size
FROM named n LEFT JOIN reach r ON r.a = n.nconst GROUP BY n.nconst"""


REFERENCE_SQL: dict[str, str] = {
}
