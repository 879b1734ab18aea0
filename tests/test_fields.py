from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from waxledger.functions import classes, fields
from waxledger.functions.numbers import exact_quotient, percent
from waxledger.plans.features.labels import words
from waxledger.sources.tables import create_local_dataframe


def alphabet(name):
    return classes.classify_alphabet(classes.detect_alphabets(name))


NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

TEXT_CASES = {
    fields.record_id: {
        "https://h/x/release/42": 42,
        "https://h/x/release/042?from=/7#/8": 42,
        "https://h/x/release/42#a?b/9": 42,
        "https://h/x/release/" + "9" * 18: 10**18 - 1,
        "https://h/x/release/" + "9" * 19: None,
        "https://h/x/release/42/": None,
        "https://h/x/release/42\n": None,
        "https://h/x/release/-42": None,
        "https://h/x/release/٤٢": None,
    },
    fields.trailing_id: {"/x/release/7": 7, "/x/release/7?a": None, "": None},
    fields.track_id: {
        "/track/5": 5,
        "/track/5/more": 5,
        "/track/5-slug": None,
        "track/5": None,
        "/track": None,
    },
    fields.master_name: {
        "A-ha - Take at Site": "Take",
        'A -  "Q" at Home at Site': '"Q"',
        f"A - {NO_BREAK_SPACE}Padded  at Site": "Padded ",
        "A - One - Two at Site": "One",
        "A -  at Site": "at Site",
        "A - ": "",
    },
    fields.release_name: {
        'A -  It\'s "Q"  at Site': " Its Q ",
        "A -  at Site": "",
        "A - - B": "- B",
        "A - None": "None",
    },
    fields.role_name: {
        "Voice [Side A] [2]": "Voice",
        "Keys, 'Kit' ": "Keys, Kit ",
        " [x]": "",
        "A[b]": "A[b]",
    },
    fields.plain_year: {
        "1987": 1987,
        "\n 87\t": 87,
        "0": 0,
        "19870": None,
        "Unknown": None,
        "": None,
    },
    fields.last_year: {
        "03 Mar 1987": 1987,
        "1984,\nagain 1987": 1987,
        "12345": 2345,
        "19??": None,
        "4000": None,
    },
    fields.rating: {
        "4": Decimal("4.00"),
        " 3.75\n": Decimal("3.75"),
        "3.745": Decimal("3.75"),
        "3.7449999": Decimal("3.74"),
        "4.999": Decimal("5.00"),
        "005.000": Decimal("5.00"),
        "0": Decimal("0.00"),
        "0." + "1" * 60: Decimal("0.11"),
        **dict.fromkeys(["5.001", "10", "-1", "1e0", "4,5", "--", "n/a", ""]),
    },
    fields.duration_seconds: {
        "3:07": 187,
        " 0:05 ": 5,
        "1:02:03": 3723,
        "9999:9999:9999": 9999 * 3661,
        **dict.fromkeys(["", "187", "3:", "3:x7", "1:2:3:4", "12345:00", "-1:00"]),
    },
    classes.script_kind: {
        "Жук": "cyrilic",
        "aΩ": "cyrilic",
        "ЂЉћё": "latin",
        "123": "latin",
        "": "latin",
    },
    alphabet: {
        "Ђ": "cyrillic",
        "ά": "greek",
        "Ž": "latin",
        "aЖΩ": "mixed",
        "ЖΩ": "mixed",
        "1×÷": "none",
    },
    words: {
        "Non-Song": ["non", "song"],
        "Q & Z": [],
        "lo_Šota 77/ΟΔΟΣ": ["lo_šota", "77", "οδος"],
    },
}


def evaluate_cases(spark, function, cases, data_type="string"):
    input_df = create_local_dataframe(
        spark, [(value,) for value in cases], f"value {data_type}"
    )
    return dict(input_df.select("value", function("value")).collect())


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_functions_return_expected_values_and_propagate_nulls(spark, function):
    cases = TEXT_CASES[function] | {None: None}
    assert evaluate_cases(spark, function, cases) == cases


def test_artist_id_defaults_to_zero_when_not_numeric(spark):
    cases = {
        "/artist/12-A-ha": 12,
        "/artist/12": 12,
        "/artist/various": 0,
        "/artist/2Pac": 0,
        "/artist": 0,
        "": 0,
    }
    assert evaluate_cases(spark, fields.artist_id, cases) == cases


def test_decade_floors_year_to_multiple_of_ten(spark):
    cases = {
        1987: "1980s",
        1990: "1990s",
        87: "80s",
        0: "0s",
        -1: "-10s",
        -(2**31): "-2147483650s",
        None: None,
    }
    assert evaluate_cases(spark, classes.decade, cases, "int") == cases


def test_length_class_upper_bounds_are_inclusive(spark):
    cases = {
        -1: "below90",
        90: "below90",
        91: "below180",
        360: "below360",
        361: "over360",
        None: None,
    }
    assert evaluate_cases(spark, classes.length_class, cases, "int") == cases


def test_exact_quotient_rounds_half_away_from_zero(spark):
    cases = {
        1: Decimal("0.13"),
        -1: Decimal("-0.13"),
        3: Decimal("0.38"),
        0: Decimal("0.00"),
        None: None,
    }
    assert (
        evaluate_cases(
            spark, lambda name: exact_quotient(col(name), lit(8), 2), cases, "int"
        )
        == cases
    )


def test_percent_handles_large_counts_and_zero_total(spark):
    counts_df = create_local_dataframe(
        spark, [(10**12, 32 * 10**12), (0, 0)], "part bigint, total bigint"
    )
    assert [row[0] for row in counts_df.select(percent("part", "total")).collect()] == [
        Decimal("3.13"),
        None,
    ]
