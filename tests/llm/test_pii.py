"""Tests for format-preserving PII pseudonymisation. The key and all numbers, dates and addresses are synthetic."""

import re
from collections import Counter
from datetime import datetime
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from somnolake.llm.feistel import permute
from somnolake.llm.pii import pseudonymise, restore
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    collect_records,
    uses_python_udf,
    with_conflicting_columns,
)

KEY = "made-up-key"
VALID_PII = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "4222222222222",
        "6011000000000000001",
    ],
    "iban": [
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
        "ES91 2100 0418 4502 0005 1332",
    ],
    "ssn": ["001-01-0001", "665-12-3456", "667-12-3456", "899-99-9999"],
    "ipv4": ["0.0.0.0", "192.0.2.17", "255.255.255.255"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958", "+353123456789"],
    "date": [
        "2024-02-29",
        "29.02.2024",
        "02/29/2024",
        "February 29, 2024",
        "29 February 2024",
        "13/01/1900",
    ],
    "email": [
        "jo.doe+7@mail.example.com",
        "averyveryverylongname1@example.org",
        "elevenchars@example.org",
    ],
}
INVALID_PII = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-12-3456",
    "123-00-4567",
    "256.1.1.1",
    "1.2.3.4.5",
    "2023-02-29",
    "1899-12-31",
    "13/13/2020",
    "x4111111111111111",
    "3.14159",
    "not@home",
]
VALID_PII_VALUES = [value for values in VALID_PII.values() for value in values]


def make_sentence(values: list[str]) -> str:
    return f"é 😀 {', or '.join(values)}."


def shape(text: str) -> str:
    return re.sub("[a-z0-9]", "x", text)


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in re.sub(r"\D", "", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def results(spark) -> list[dict]:
    texts = [
        *VALID_PII_VALUES,
        *INVALID_PII,
        make_sentence(VALID_PII_VALUES + INVALID_PII),
        f"{LONG_TEXT} 192.0.2.17",
        "2024-02-29T10:00",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), "pii"
    ).withColumn("original", F.col("text"))
    pseudonymised_df = pseudonymise(docs, KEY)
    assert not uses_python_udf(pseudonymised_df)
    return collect_records(pseudonymised_df)


@pytest.fixture(scope="module")
def new(results) -> dict[str, str]:
    return {row["original"]: row["text"] for row in results}


@pytest.mark.parametrize(("rows", "columns"), [(1, 10), (7, 13), (30, 30)])
def test_feistel_network_is_an_invertible_permutation(spark, rows, columns):
    dimensions = F.lit(rows), F.lit(columns)
    permuted_df = spark.range(rows * columns).withColumn(
        "image", permute(F.col("id"), *dimensions, F.lit(KEY))
    )
    permuted_df = permuted_df.withColumn(
        "back", permute(F.col("image"), *dimensions, F.lit(KEY), inverse=True)
    )
    actual = (
        permuted_df.withColumn(
            "other", permute(F.col("id"), *dimensions, F.lit("other-key"))
        )
        .toArrow()
        .to_pydict()
    )
    assert (
        sorted(actual["image"])
        == actual["back"]
        == actual["id"]
        != actual["image"]
        != actual["other"]
    )


def test_pseudonyms_differ_from_originals_and_preserve_format_and_validity(
    results, new
):
    kinds = {row["original"]: [span["kind"] for span in row["pii"]] for row in results}
    assert all(
        kinds[value] == [kind] and new[value] != value
        for kind in VALID_PII
        for value in VALID_PII[kind]
    )
    assert all(
        shape(new[value]) == shape(value)
        for kind in ("card", "ssn", "phone", "email")
        for value in VALID_PII[kind]
    )
    assert all(
        passes_luhn(new[card]) and new[card][0] == card[0] for card in VALID_PII["card"]
    )
    assert all(
        re.fullmatch(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)\d+", new[ssn])
        for ssn in VALID_PII["ssn"]
    )
    ibans = (new[iban].replace(" ", "") for iban in VALID_PII["iban"])
    assert all(
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        for iban in ibans
    )
    assert datetime.strptime(new["13/01/1900"], "%d/%m/%Y").day > 12
    assert all(IPv4Address(new[address]) for address in VALID_PII["ipv4"])
    assert new["+44 20 7946 0958"].startswith("+44 ") and new[
        "+353123456789"
    ].startswith("+353")


def test_pseudonyms_are_consistent_across_formats_and_documents(new):
    assert new["4111 1111 1111 1111"].replace(" ", "") == new["4111111111111111"]
    assert re.sub(r"\D", "", new["+1 (202) 555-0143"]) == "1" + new[
        "202-555-0143"
    ].replace("-", "")
    date_formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y")
    assert (
        len(
            {
                datetime.strptime(new[date_str], fmt)
                for date_str, fmt in zip(VALID_PII["date"], date_formats)
            }
        )
        == 1
    )
    assert new["2024-02-29T10:00"] == f"{new['2024-02-29']}T10:00"
    assert new[f"{LONG_TEXT} 192.0.2.17"] == f"{LONG_TEXT} {new['192.0.2.17']}"
    assert new[make_sentence(VALID_PII_VALUES + INVALID_PII)] == make_sentence(
        [new[value] for value in VALID_PII_VALUES + INVALID_PII]
    )


def test_invalid_values_and_edge_case_rows_are_unchanged_and_span_offsets_match(
    results, new
):
    assert all(
        new[text] == text
        for text in [*INVALID_PII, *(text for _, text in EDGE_CASE_ROWS)]
    )
    assert Counter(
        (row["doc_id"], row["text"]) for row in results if not row["pii"]
    ) >= Counter(EDGE_CASE_ROWS)
    assert all(
        row["text"].startswith(span["pseudonym"], span["start"])
        for row in results
        for span in row["pii"]
    )


def test_restore_recovers_original_text(spark, new):
    restored_df = restore(documents(spark, list(enumerate(new.values()))), KEY)
    assert [
        row["text"] for row in collect_records(restored_df.orderBy("doc_id"))
    ] == list(new)


def test_empty_input_returns_no_rows_and_empty_key_raises(spark):
    assert pseudonymise(documents(spark, []), KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonymise(documents(spark, []), "")
