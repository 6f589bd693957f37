"""Test that pseudonyms are valid, consistent and reversible. All PII and keys are synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    date_format,
    explode,
    expr,
    lit,
    when,
)

from gradetrail.llm.feistel import Feistel, between
from gradetrail.llm.pseudonyms import pseudonymise, pseudonymise_text, restore_text
from tests.llm import plain_pseudonyms
from tests.llm.corpus import documents
from tests.support import get_executed_plan, tuples

KEY = "made-up key"

PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "9792000000000003",
    ],
    "iban": [
        "GB82WEST12345698765432",
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
    ],
    "ssn": ["078-05-1120", "899-99-9999"],
    "phone": [
        "+1 (415) 555-0134",
        "415.555.0134",
        "(136) 555-7479",
        "+44 20 7946 0958",
    ],
    "ipv4": ["192.0.2.55", "203.0.113.255"],
    "date": [
        "2020-02-29",
        "29 February 2020",
        "February 29, 2020",
        "29.02.2020",
        "12/31/2099",
    ],
    "email": ["Jo.Doe+7@mail.example.com", "jo.doe+7@MAIL.example.com"],
}
NON_PII_TEXTS = [
    "4111111111111112 GB83WEST12345698765432 666-05-1120 078-00-1120 256.1.1.1 1.2.3.4.5",
    "2021-02-29 1899-12-31 0.4111111111111111 x4111111111111111 Version 2.0. a@b 1234567",
    "1700000000000001",
    "",
]


def pseudonymize_texts(spark, texts, key=KEY):
    df = documents(spark, enumerate(texts)).select(
        "text", pseudonymise_text(col("text"), key)
    )
    return dict(df.collect())


def digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def test_feistel_network_permutes_entire_domain(spark):
    def get_symbol_class(_symbol, index):
        return when(index == 1, between(3, 9)).otherwise(between(0, 9))

    domain_df = spark.range(700).selectExpr(
        "array(id % 10, 3 + id DIV 100, id DIV 10 % 10) AS old"
    )
    permuted_df = domain_df.withColumn(
        "new", Feistel(KEY).permute(col("old"), get_symbol_class, lit(""))
    )
    restored_col = Feistel(KEY, inverse=True).permute(
        col("new"), get_symbol_class, lit("")
    )
    original, permuted, restored = zip(
        *permuted_df.select("old", "new", restored_col).collect(), strict=True
    )
    assert sorted(permuted) == sorted(original) and restored == original
    assert (
        sum(before == after for before, after in zip(original, permuted, strict=True))
        < 8
    )


def test_pseudonyms_are_valid_and_preserve_format(spark):
    results = pseudonymize_texts(
        spark, [value for values in PII_VALUES.values() for value in values]
    )
    pseudonyms = {
        kind: [results[value].text for value in values]
        for kind, values in PII_VALUES.items()
    }

    for kind, values in PII_VALUES.items():
        for value, pseudonym in zip(values, pseudonyms[kind], strict=True):
            assert results[value].kinds == [kind] and pseudonym != value
            assert "February" in value or shape(pseudonym) == shape(value)
    for card in map(digits, pseudonyms["card"]):
        luhn_terms = (
            int(digit) << position % 2 for position, digit in enumerate(reversed(card))
        )
        assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    for iban in pseudonyms["iban"]:
        assert (
            int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4] if c != " ")) % 97
            == 1
        )
    assert all(map(IPv4Address, pseudonyms["ipv4"]))

    for kind in ("card", "iban", "phone"):
        assert digits(pseudonyms[kind][0])[-10:] == digits(pseudonyms[kind][1])[-10:]
    assert pseudonyms["email"][0].lower() == pseudonyms["email"][1].lower()
    formats = ["%Y-%m-%d", "%d %B %Y", "%B %d, %Y", "%d.%m.%Y"]
    assert len(set(map(datetime.strptime, pseudonyms["date"], formats))) == 1


def test_long_text_round_trips_with_same_key(spark):
    days = (date(1900, 1, 1) + timedelta(n) for n in range(0, 73049, 97))
    values = [value for values in PII_VALUES.values() for value in values]
    text = (
        "filler " * 200_000
        + "!! é ".join([*values, *NON_PII_TEXTS, *map(str, days)])
        + "."
    )
    text += "\n+1 (855) 555-4208 4111111111111111 2020-01-05T10:00"
    masked = pseudonymize_texts(spark, [text])[text]

    assert len(masked.kinds) == len(values) + 754 + 3
    assert not set(values) & set(masked.text.split("!! é "))
    restored_df = documents(spark, [(1, masked.text)]).select(
        restore_text(col("text"), KEY)
    )
    assert restored_df.first()[0] == text
    assert (
        pseudonymize_texts(spark, [text], "another made-up key")[text].text
        != masked.text
    )


def test_detects_pii_next_to_numbers_and_letters(spark):
    cases = [
        ("in 2024 ", "4111 1111 1111 1111", " was used"),
        ("order 5678 ", "4111 1111 1111 1111", " 2025"),
        ("AB12 ", "4111 1111 1111 1111", ""),
        ("", "BE68 5390 0754 7034", " 100 EUR"),
        ("", "BE68 5390 0754 7034", " FROM 1000"),
        ("«", "josé@example.com", "»"),
        ("...", "jo@müller.de", "."),
        ("", "maría.garcía@example.com", ""),
        ("请联系", "jo.doe@example.com", "获取"),
        ("", "Иван@пример.рф", ""),
    ]
    results = pseudonymize_texts(
        spark, [text for case in cases for text in (case[1], "".join(case))]
    )
    for prefix, value, suffix in cases:
        assert len(results[value].kinds) == 1 and results[value].text[:7] != value[:7]
        assert (
            results[prefix + value + suffix].text
            == prefix + results[value].text + suffix
        )


def test_masks_all_digits_of_long_phone_number_except_country_code(spark):
    results = pseudonymize_texts(
        spark, [f"+353 1234 5678 90{suffix:02}" for suffix in range(40)]
    )
    digits_by_position = zip(
        *(digits(masked.text) for masked in results.values()), strict=True
    )
    assert [len(set(values)) > 1 for values in digits_by_position] == [False] * 3 + [
        True
    ] * 12


@pytest.mark.parametrize("formats", [("dd/MM/yyyy", "MM/dd/yyyy"), ("d.M.yyyy",)])
def test_all_dates_are_permuted_within_each_format(spark, formats):
    day = expr("date_add(DATE '1900-01-01', int(id))")
    formatted_dates = array_distinct(array(*(date_format(day, fmt) for fmt in formats)))
    dates_df = spark.range(73_049, numPartitions=8).select(
        explode(formatted_dates).alias("text")
    )
    pseudonyms = dict(
        dates_df.select("text", pseudonymise_text(col("text"), KEY)["text"]).collect()
    )
    assert sorted(pseudonyms.values()) == sorted(pseudonyms)
    assert sum(original == pseudonym for original, pseudonym in pseudonyms.items()) < 50


def test_fuzzed_texts_match_python_reference(spark):
    rng = random.Random(0)
    texts = [plain_pseudonyms.generate_pii_text(rng) for _ in range(300)]
    results = pseudonymize_texts(spark, texts)
    assert [results[text].text for text in texts] == [
        plain_pseudonyms.mask(t, KEY) for t in texts
    ]


def test_non_pii_is_unchanged_and_plan_has_no_python_udf_or_shuffle(spark):
    corpus_df = documents(
        spark, [*enumerate(NON_PII_TEXTS), (None, None), (None, None)]
    )
    masked_df = pseudonymise(corpus_df, KEY)
    assert tuples(masked_df) == tuples(corpus_df)
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_executed_plan(masked_df)
    )
    assert pseudonymise(documents(spark, []), KEY).isEmpty()
