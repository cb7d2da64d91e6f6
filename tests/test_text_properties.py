"""Property tests: text-derived columns agree with a plain Python reading of the text."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.functions import text
from footfall.operators import prepare

digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
seps = st.sampled_from(["-", "/", " ", ""])
stamps = st.builds(
    lambda y, s1, m, s2, d, rest: f"{y}{s1}{m}{s2}{d}{rest}",
    digits, seps, digits, seps, digits, st.sampled_from(["T08:00:00.000", "", " 08:00:00 AM", "x"]),
)
days = st.one_of(st.none(), st.sampled_from(["Saturday", "saturday", "Sunday ", "Monday", "xSundayx", ""]))


def _python_key(text):
    head = text[:10]
    if len(head) != 10 or head[4] != "-" or head[7] != "-" or not (head[:4] + head[5:7] + head[8:]).isdigit():
        return None
    try:
        return dt.datetime.strptime(head, "%Y-%m-%d").strftime("%Y%m%d")
    except ValueError:
        return None


def _python_day_type(day):
    if day is None:
        return None
    return "Weekend" if ("Saturday" in day or "Sunday" in day) else "Weekday"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(stamps, st.sampled_from(["2020-02-29T00:00:00.000", "2021-02-29T00:00:00.000"])), days), min_size=1, max_size=40))
def test_date_key_and_day_type_match_python(spark, rows):
    df = spark.createDataFrame([(i, t, d) for i, (t, d) in enumerate(rows)], "id long, date_time string, day string")
    got = {r.id: (r.date_key, r.day_type) for r in prepare.enrich_counts(df).collect()}
    want = {i: (_python_key(t), _python_day_type(d)) for i, (t, d) in enumerate(rows)}
    assert got == want


def test_date_keys_come_without_formatting_dates(spark):
    """Formatting takes most of the time of a job that only needs the key; odd dates keep their meaning."""
    texts = ["2020-02-29T08", "2021-02-29", "0001-01-01", "9999-12-31", "2020-1-01", None]
    keys = spark.createDataFrame([(t,) for t in texts], "t string").select(text.date_key("t").alias("key"))
    assert [r.key for r in keys.collect()] == ["20200229", None, "00010101", "99991231", None, None]
    assert "date_format" not in keys._jdf.queryExecution().analyzed().toString()
