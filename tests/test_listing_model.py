"""The listing rules against a plain-Python model of the same written rules, on
generated messy records (many rows per DataFrame)."""

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.operators import listings as L
from tests.test_text_rules import model_split, model_trim


def model(rec: dict) -> tuple:
    info, typ, people = rec["info"], rec["type"], rec["people"]
    if info is None:
        return ("null_info", None)
    parts = model_split(info, "/")
    if len(parts) < 3:
        return ("short_info", None)
    date = model_trim(parts[-2])
    if date != "" and set(date) == {"-"}:
        return ("bad_date", None)
    tparts = None if typ is None else model_split(typ, ": ")
    if tparts is None or len(tparts) < 2:
        return ("bad_type", None)
    pparts = None if people is None else model_split(people, "(")
    if pparts is None or len(pparts) < 2 or (pparts[1] != "" and set(pparts[1]) == {"人"}):
        return ("bad_people", None)
    clean = {
        "name": parts[0],
        "date": date,
        "year": model_split(date, "-")[0],
        "price": model_trim(parts[-1]),
        "type": model_trim(tparts[1]),
        "people": model_trim(model_split(pparts[1], "人")[0]),
    }
    return (None, clean)


# Record pieces made up for the test, mixing the characters the rules react to.
piece = st.lists(st.sampled_from(list("a1 -/(人:\t　") + [": ", "元", "-5"]), max_size=8).map("".join)
word = st.lists(st.sampled_from(list("a1 -\t　元")), min_size=1, max_size=5).map("".join)
# Well-formed shapes come up three times as often as free-form text or null.
shaped_info = st.lists(word, min_size=3, max_size=5).map("/".join)
shaped_type = st.tuples(word, word).map(": ".join)
shaped_people = st.tuples(word, word, word).map(lambda t: f"{t[0]}({t[1]}人{t[2]}")
info = st.one_of(shaped_info, shaped_info, shaped_info, piece, st.none())
typ = st.one_of(shaped_type, shaped_type, shaped_type, piece, st.none())
people = st.one_of(shaped_people, shaped_people, shaped_people, piece, st.none())
record = st.fixed_dictionaries({"type": typ, "info": info, "people": people})


@settings(max_examples=6, deadline=None)
@given(st.lists(record, min_size=30, max_size=80))
def test_rules_match_model(spark, records):
    rows = [(i, r["type"], r["info"], "t", "s", r["people"]) for i, r in enumerate(records)]
    df = spark.createDataFrame(rows, "listing_id long, type string, info string, title string, star string, people string")
    valid = 0
    for r in L.assess(df).collect():
        reason, clean = model(records[r["listing_id"]])
        valid += reason is None
        assert r["reject_reason"] == reason, records[r["listing_id"]]
        if clean is not None:
            got = {k: r["clean_" + k] for k in clean}
            assert got == clean, records[r["listing_id"]]
    assert 0 <= valid <= len(records)
