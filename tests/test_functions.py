"""Unit tests for column expressions on hand-written values. All listings are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from speclake.functions import csv_line, specs, values
from speclake.plans.rules import Rules
from speclake.schemas import ATTRIBUTE_GROUPS, LISTING_COLUMNS, raw_schema
from speclake.session import create_local_table

STANDARD_CASES = {
    "mobile_name": {
        "Samsung Nova 5 (8GB RAM + 128GB)": ["Nova 5"],
        "Nothing Phone (2a) Plus (12GB)": ["Phone"],
        "vivo A (2024) Pro": ["A  Pro"],
        "Nokia (2020)": [""],
        "Jio": [None],
        "Sony (a) $1 " + "(" * 50_000: ["$1 " + "(" * 50_000],
        "Sony  Z (open ": ["Z (open"],
    },
    "price": {
        "₹1,29,999": [129999],
        " ₹ 5 ": [5],
        "₹99.50": [None],
        "₹" + "9" * 19: [None],
        None: [None],
    },
    "rating": {1.0: [1.0], 5.0: [5.0], 0.9: [None], 5.1: [None], float("nan"): [None]},
    "connectivity": {
        "Dual Sim, 3G, 4G, 5G, VoLTE, Wi-Fi, NFC": [True, "5G", True, True, True],
        "Triple Sim, 3G, No NFC": [False, "3G", False, False, True],
        "dual sim, 5g, volte, WiFi": [False, None, False, False, False],
        None: [None] * 5,
    },
    "processor": {
        "Chip 8, Octa Core, 3.2 GHz Processor": ["OCTA", 3.2],
        "Octa-Core, 2ghz": ["Unknown", 2.0],
        "Single Core, 208 MHz": ["SINGLE", None],
        "Núcleo Óctuple Core": ["ÓCTUPLE", None],
        None: [None, None],
    },
    "storage": {
        "8 GB RAM, 128 GB inbuilt": [8, 128],
        "8 GB RAM, 256 GB inbuilt": [8, 256],
        "32 MB RAM, 64 MB inbuilt": [32, 64],
        "1.5 GB RAM, 1 TB inbuilt": [5, None],
    },
    "battery": {
        "5000 mAh Battery with 33W Fast Charging": [5000, 33, "t"],
        "5,000 mAh Battery with 22.5W fast charging": [0, 5, "t"],
        "800 mAh Battery, 2 weeks standby": [800, 2, "f"],
        "1200mAh, No Fast Charging": [1200, None, "t"],
        "1" * 8000 + ", 900 mAh": [900, None, "f"],
        None: [None] * 3,
    },
    "display": {
        "6.7 inches, 1080 x 2400 px, 120 Hz Display": [7, 120, 1080, 2400],
        "6.67 inches AMOLED 2X, 1440 x 3200 px": [67, None, 2, 3200],
        "6inches, 720x1600px": [None, None, 720, 1600],
        "6  inches": [None] * 4,
    },
    "os": {
        "Android v14": ["ANDROID"],
        "KaiOS v2.5": ["KAI"],
        "HarmonyOS, runs Android apps": ["ANDROID"],
        "No FM Radios": ["IOS"],
        "Bluetooth": ["Other"],
        None: ["Other"],
    },
}

CORRECTED_CASES = {
    "mobile_name": {
        "Nothing Phone (2a) Plus (12GB)": ["Phone  Plus"],
        "Sony ((a) " + "(" * 50_000: ["(" * 50_000],
    },
    "storage": {"1.5 GB RAM, 1 TB inbuilt": [1.5, 1024.0], "512mb ram": [0.5, None]},
    "battery": {
        "5,000 mAh, 22.5W": [5000, 22.5, "f"],
        "18.5 Wh, 2 weeks": [None, None, "f"],
        "12,34,567 mAh": [34567, None, "f"],
        "1,0000 mAh": [0, None, "f"],
        "111," * 10_000 + " 4,500 mAh": [4500, None, "f"],
    },
    "display": {
        "6.67 inches AMOLED 2X, 1440 x 3200 px": [6.67, None, 1440, 3200],
        "6inches": [6.0, None, None, None],
    },
}


def evaluate(spark, data_type, inputs, expression):
    df = create_local_table(spark, [(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("corrected", "field"),
    [(False, field) for field in STANDARD_CASES]
    + [(True, field) for field in CORRECTED_CASES],
)
def test_parses_fields_into_attributes(spark, corrected, field):
    cases = (CORRECTED_CASES if corrected else STANDARD_CASES)[field]
    rows = [
        [text if name == field else None for name in LISTING_COLUMNS] for text in cases
    ]
    attributes = Rules(corrected=corrected).attributes()
    derived_columns = [
        attributes[name] for name in ATTRIBUTE_GROUPS.get(field, ["mobile_model"])
    ]
    parsed_df = create_local_table(spark, rows, raw_schema(LISTING_COLUMNS)).select(
        *derived_columns
    )
    assert [list(row) for row in parsed_df.collect()] == list(cases.values())


def test_brand_is_delimited_only_by_ascii_space(spark):
    names = ["vivo A", "Jio", " Apple One", "Oppo X", None]
    assert evaluate(spark, "string", names, specs.brand_of) == [
        "VIVO",
        "JIO",
        "",
        "OPPO X",
        None,
    ]


def test_mobile_codes_are_zero_padded_but_never_truncated(spark):
    prefix = F.lit("001")
    day = F.lit(date(2024, 7, 9))
    codes = evaluate(
        spark,
        "bigint",
        [1, 99, 100, 1000],
        lambda number: specs.mobile_code(prefix, day, number),
    )
    assert codes == ["001240709001", "001240709099", "001240709100", "0012407091000"]


def test_double_formatting_matches_python_repr(spark):
    numbers = [4.0, 3.36, 1e7, 12345678.5, 0.0005, -2e9]
    texts = evaluate(
        spark,
        "double",
        [*numbers, -0.0, float("nan")],
        lambda value: values.to_text(value, DoubleType()),
    )
    assert texts == [*map(repr, numbers), "0.0", None]


def test_casts_text_to_number_or_null(spark):
    texts = ["4", " 4.50 ", "1e1", "NaN", "4f", "0x1p2", "four", None]
    assert evaluate(spark, "string", texts, values.to_number) == [
        4.0,
        4.5,
        10.0,
        *[None] * 5,
    ]
    integers = evaluate(
        spark,
        "string",
        ["8", "8.0", "8.5"],
        lambda text: values.from_text(text, LongType()),
    )
    assert integers == [8, 8, None]


def test_inferred_types(spark):
    texts = ["06", "-4.5", "9" * 19, " 4", "4\n", "4.", None]
    type_names = evaluate(
        spark,
        "string",
        texts,
        lambda text: values.type_name(values.infer_type_rank(text)),
    )
    assert type_names == [
        "bigint",
        "double",
        "double",
        "string",
        "string",
        "string",
        "empty",
    ]


def test_strict_csv_parsing_flags_malformed_lines(spark):
    # The malformed lines are synthetic.
    expected_reasons = {
        'a,"b, ""c""",': None,
        "short": None,
        '"' + 'x""' * 20_000 + '"': None,
        "a,b,c,": "too_many_fields",
        'a,"open': "broken_quoting",
        '6.5" screen': "broken_quoting",
        '"a" ,b': "broken_quoting",
    }

    def get_reason(line):
        return csv_line.get_malformed_reason(
            line, csv_line.split_fields(line), F.lit(3)
        )

    actual_reasons = evaluate(spark, "string", expected_reasons, get_reason)
    assert actual_reasons == list(expected_reasons.values())


def test_null_tokens_require_exact_match(spark):
    line = 'NA,"N/A",NULL,null,NaN,,"", NA,na,"say ""NA"""'
    (fields,) = (
        spark.range(1)
        .select(F.transform(csv_line.split_fields(F.lit(line)), csv_line.field_value))
        .first()
    )
    assert fields == [*[None] * 7, " NA", "na", 'say "NA"']
