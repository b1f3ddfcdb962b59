import sys
import unicodedata
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linernotes.functions import identity, parsing, text
from linernotes.functions.clock import floor_div
from linernotes.functions.cursors import ALBUM_LIST_CURSOR, RANKING_CURSOR
from tests import brute_force
from tests.odd_tables import cursor


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, cases, input_type=pa.string()):
        input_df = spark.createDataFrame(
            pa.table({"value": pa.array(list(cases), input_type)})
        )
        results = (
            input_df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_clean_trims_only_spaces_and_c0_control_characters(check):
    unchanged = {
        value: value for value in ("a  b", "\u00a0a\u3000", "a \u2028", "a\x7f")
    }
    check(
        text.clean,
        {
            " abc ": "abc",
            "\x00\tabc\r\n": "abc",
            "": None,
            "  ": None,
            None: None,
            **unchanged,
        },
    )


def test_split_names(check):
    cases = {
        None: [],
        " ": [],
        " Ada,  Bo , , Cy\t,": ["Ada", "Bo", "Cy"],
        "A,A": ["A", "A"],
        "A，B": ["A，B"],
    }
    check(text.split_names, cases)


def test_genre_tags(check):
    check(
        text.genre_tags,
        {" Rock , pop,rock,": ["rock", "pop"], "É\t": ["É\t"], None: None},
    )
    check(text.leading_genre, {" Rock ,pop": "rock", ",pop": None, None: None})


def test_parse_date(check):
    invalid = [
        None,
        "",
        "2013/04/29",
        "2013-13-40",
        "2013-02-29",
        "2013-4-9",
        "2013",
        "2013-04-29T00",
        "0000-01-01",
    ]
    valid = {
        " 2012-02-29\t": date(2012, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        "0001-01-01": date.min,
    }
    check(parsing.parse_date, valid | dict.fromkeys(invalid))


def test_parse_duration(check):
    equivalent = dict.fromkeys(
        ["03:47", " 3:47 ", "3:47::", "+3 : +47 :", "0000000000003:047"], 227_000
    )
    invalid = [
        None,
        "",
        "3",
        "03:",
        ":47",
        "aa:bb",
        "03:60",
        "-1:10",
        "1:-5",
        "1:02:03",
        "3:47: :",
        "٣:47",
    ]
    boundary_cases = {
        "-0:00": 0,
        "35791:23": 2_147_483_000,
        "35791:24": None,
        "9" * 30 + ":00": None,
    }
    check(
        parsing.parse_duration_ms, equivalent | boundary_cases | dict.fromkeys(invalid)
    )


def test_parse_explicit(check):
    false_cases = dict.fromkeys([None, "", "No", "true", "Y", " Yes", "yes\n"], False)
    check(parsing.parse_explicit, {"Yes": True, "yEs": True, **false_cases})


def test_fold_ignores_case_accents_width_and_punctuation(check):
    cases = {
        "  Hello  World! 12 ": "helloworld12",
        "Zoë": "zoe",
        "ＡＤＡ！": "ada",
        "İzmir": "izmir",
        "ﬁ½": "fi12",
    }
    extra_cases = {
        "가을✨": "가을",
        unicodedata.normalize("NFD", "가을"): "가을",
        "ㄱㅏ": "가",
        "Straße": "strae",
    }
    check(
        identity.fold, cases | extra_cases | {"!!!": "", "日本": "", "": "", None: None}
    )


def test_fold_matches_reference_for_all_assigned_code_points(check):
    all_chars = map(chr, range(sys.maxunicode + 1))
    assigned_chars = [
        char
        for char in all_chars
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    names = [
        "".join(assigned_chars[start : start + 40])
        for start in range(0, len(assigned_chars), 40)
    ]
    check(identity.fold, {name: brute_force.normalize_name(name) for name in names})


def test_album_and_track_keys_encode_null_date_differently(check):
    def build_keys(release_date):
        release_date = release_date.cast("date")
        track_key = identity.track_key(
            F.lit("t"),
            F.lit(None),
            release_date,
            F.array(F.lit("b"), F.lit(""), F.lit("b"), F.lit("a")),
        )
        return F.array(
            identity.album_key(F.lit("x"), release_date),
            identity.album_key(F.lit(None), release_date),
            track_key,
        )

    check(
        build_keys,
        {
            None: ["x|null", None, "t|||,a,b,b"],
            "2020-01-02": ["x|2020-01-02", None, "t||2020-01-02|,a,b,b"],
        },
    )


def test_encoded_cursors_are_compact_and_single_line(check):
    values = [0, 20, -(2**63), 2**63 - 1]
    check(
        lambda n: RANKING_CURSOR.encode(n, n),
        {n: cursor(albumCount=n, artistId=n) for n in values},
        pa.int64(),
    )
    null_year = F.lit(None).cast("int")
    check(
        lambda n: ALBUM_LIST_CURSOR.encode(null_year, n),
        {7: cursor(releaseYear=None, albumId=7)},
        pa.int64(),
    )


def test_only_valid_cursors_decode(check):
    valid = [
        cursor(),
        cursor() + "=",
        cursor(albumId=2**63 - 1, releaseYear=None),
        cursor(' {"\\u0061lbumId" : -0}\n'),
    ]
    # Deliberately malformed cursors.
    bad_payloads = [
        '{"albumId":1}x',
        "{}{}",
        "{},{}",
        "[]",
        "null",
        "{'albumId':1}",
        '{"albumId":01}',
        '{"albumId":1,}',
    ]
    bad_id_cursors = [
        cursor(albumId=value) for value in ("1", "", 1.0, True, [1], 2**63)
    ]
    other_bad_cursors = [
        cursor(releaseYear=2**31),
        cursor(artistId=1),
        cursor(_seal="1"),
    ]
    other_bad_cursors += [cursor() + "==", " e30", "e30\n", "e", "_w"]
    invalid_cases = dict.fromkeys(
        [*map(cursor, bad_payloads), *bad_id_cursors, *other_bad_cursors], False
    )
    check(
        lambda encoded: ALBUM_LIST_CURSOR.decode(encoded).isNotNull(),
        dict.fromkeys(valid, True) | invalid_cases,
    )


def test_floor_div_is_exact_and_rounds_down(check):
    check(
        lambda n: floor_div(n, 10),
        {n: n // 10 for n in (-11, -10, -1, 0, 9, 2**63 - 1)},
        pa.int64(),
    )
