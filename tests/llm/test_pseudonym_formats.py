"""Personal data in its common formats, all made up for the test."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from quarry.llm import jobs, pseudonyms

FORMATS = {
    "555-123-4567": r"555-\d{3}-\d{4}", "555.123.4567": r"555\.\d{3}\.\d{4}", "07911 123456": r"07\d{3} \d{6}", "020 7946 0958": r"02\d \d{4} \d{4}",
    "02.03.1990": r"\d\d\.\d\d\.\d{4}", "03/25/1990": r"\d\d/\d\d/\d{4}", "02/29/1992": r"\d\d/\d\d/\d{4}", "2024/02/29": r"\d{4}/\d\d/\d\d",
    "31.12.1650": r"\d\d\.\d\d\.\d{4}", "4111.1111.1111.1111": r"(\d{4}\.){3}\d{4}", "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
    "GB82WEST12345698765432": r"GB\d\dWEST\d{14}", "FR1420041010050500013M02606": r"FR\d{21}M\d{5}|FR\d{2}\d+M\d+",
    "2001:db8::1": r"2001:[0-9a-f]{3}::[0-9a-f]", "fe80:0:0:0:202:b3ff:fe1e:8329": r"fe80(:[0-9a-f]){3}:[0-9a-f]{3}(:[0-9a-f]{4}){3}",
    "a" * 90 + "@example.com": r"user-[0-9a-f]{16}@mail\.invalid",
}
HARMLESS = ["std::vector<int> a::b", "at 10:20:30 or 2024:10:11", "version 1.02.03.2000", "order 12345 678", "13/13/1990 and 30.02.1990", "AB12 CDEF 1234 5678 9012", ""]


def changed(spark, texts: list[str], key: str = "k1") -> list[tuple[str, int]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [(r.text, r.n_replaced) for r in pseudonyms.pseudonymised(docs, key).orderBy("doc_id").collect()]


def remainder(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def test_common_formats_are_replaced_in_their_form(spark):
    found = changed(spark, [f"it is {value}, again {value}." for value in FORMATS])
    for (value, form), (text, count) in zip(FORMATS.items(), found):
        new = re.fullmatch(r"it is (.*), again (.*)\.", text)
        assert count == 2 and new[1] == new[2] != value and re.fullmatch(form, new[1]), (value, text)
        if re.match("[A-Z]{2}", value):
            assert remainder(new[1].replace(" ", "")) == 1


def test_words_around_an_account_and_harmless_text_stay(spark):
    (text, count), (card, cards), *rest = changed(spark, ["pay BE68 5390 0754 7034 NOW OR NEVER", "ID12 4111 1111 1111 1111", *HARMLESS])
    assert count == 1 and text.endswith(" NOW OR NEVER") and "7034" not in text
    assert cards == 1 and card.startswith("ID12 ") and "4111 1111" not in card
    assert rest == [(t, 0) for t in HARMLESS]


def test_dates_never_meet(spark):
    days = [dt.date(1990, 1, 1) + dt.timedelta(n) for n in range(1500)]
    texts = [f"{d:%m/%d/%Y}" for d in days if d.day > 12] + [f"{d:%d/%m/%Y}" for d in days]
    new = [text for text, _ in changed(spark, texts)]
    late = sum(d.day > 12 for d in days)
    assert len(set(new)) == len(texts)
    assert all(dt.datetime.strptime(t, "%m/%d/%Y").day > 12 for t in new[:late]) and all(dt.datetime.strptime(t, "%d/%m/%Y") for t in new[late:])


def test_odd_tables_and_missing_key(spark, data_root, monkeypatch):
    long = "x" * 300_000 + " 555-123-4567 " + "1 " * 100_000
    rows = [(1, None, "a"), (2, long, "b"), (2, long, "b")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, found string")
    got = pseudonyms.pseudonymised(docs, "k").orderBy("doc_id").collect()
    assert [(r.found, r.n_replaced) for r in got] == [("a", 0), ("b", 1), ("b", 1)] and got[1] == got[2] and len(got[1].text) == len(long)
    assert pseudonyms.pseudonymised(docs.limit(0), "k").count() == 0
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    with pytest.raises(ValueError):
        jobs.pseudonymised_documents(spark, f"{data_root}/sf0.001")
