"""White-space stripping, word counts and text redaction agree with Python
on generated text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from quarry.functions.text import strip, word_count

WS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0        　"
texts = st.text(alphabet=st.sampled_from(list(WS) + list("ab é7-") + ["​"]), max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_strip_and_words_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(strip("t").alias("s"), word_count("t").alias("w")).collect()
    assert [(r.s, r.w) for r in got] == [(v.strip(), len(v.split())) for v in values]


# Made-up secrets for the test only, and what may be left of them.
REDACTED = {
    "api_key=abc123 and API-KEY: 'zz_9'": "api_key=***REDACTED*** and API-KEY=***REDACTED***'",
    "password = hunter2 pwd:'x y'": "password=***REDACTED*** pwd=***REDACTED*** y'",
    "Bearer abcdef stays, token=tok.en-1 goes": "Bearer abcdef stays, token=***REDACTED*** goes",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1234": "card ****-****-****-1111 and ****-****-****-1234",
    "seventeen digits: 41111111111111112": "seventeen digits: 41111111111111112",
    "ssn 123-45-6789, not 1234-45-6789": "ssn ***-**-6789, not 1234-45-6789",
    "mail ab@example.com and jonathan.doe+x@mail.example.org": "mail ab***@example.com and jon***@mail.example.org",
    "naïve émail: éab@example.com": "naïve émail: éab@example.com",
    "nothing here": "nothing here",
    "": "",
}
EMAILS = st.from_regex(r"[a-z]{1,6}@[a-z]{1,5}\.(com|org)", fullmatch=True)
DIGITS = st.from_regex(r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}", fullmatch=True)
