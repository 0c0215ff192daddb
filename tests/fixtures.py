"""Small hand-built inputs with known answers.

All rows here are made up for the tests: the device ids, places, sources
and amounts are invented to exercise one rule each.
"""

from __future__ import annotations

import datetime as _dt

from regionlens import schemas

UK = "United Kingdom"
NOT_SET = "(not set)"

# Traffic cases: (source, medium, gclid, rule number, channel).
TRAFFIC_CASES = [
    ("google", "cpc", "g1", 1, "Paid Search"),
    ("newsletter", "email", "", 1, "Paid Search"),
    ("Bing", "PPC", None, 2, "Paid Search"),
    ("plumbing-deals", "cpc", None, 2, "Paid Search"),
    ("fb", "paid_social", None, 3, "Paid Social"),
    ("instagram", "cpc", None, 3, "Paid Social"),
    ("adnet", "banner", None, 4, "Display"),
    ("adnet", "display_ads", None, 11, "Other"),
    ("google", "organic", None, 5, "Organic Search"),
    ("facebook", "organic", None, 5, "Organic Search"),
    ("forum", "sm", None, 6, "Organic Social"),
    ("youtube", "cpc", None, 6, "Organic Social"),
    ("reddit.com", "referral", None, 6, "Organic Social"),
    ("newsletter", "email", None, 7, "Email"),
    ("mail.example.org", "referral", None, 7, "Email"),
    ("partner", "affiliates", None, 8, "Affiliates"),
    ("fb", "referral", None, 9, "Referral"),
    ("(direct)", "(none)", None, 10, "Direct"),
    (None, "cpc", None, 10, "Direct"),
    ("(Direct)", "(none)", None, 11, "Other"),
]

# Geography cases: (country, region, city, expected TV region); rows 0 to 14
# also form the test lookup.
GEO_CASES = [
    (UK, "England", "London", "London"),
    (UK, "England", "Birmingham", "Midlands"),
    (UK, "England", "Manchester", "North West"),
    (UK, "England", "Leeds", "Yorkshire"),
    (UK, "England", "Durham", "North East"),
    (UK, "England", "King's Lynn", "East"),
    (UK, "England", "Oxford", "South & South East"),
    (UK, "England", "Bristol", "West & South West"),
    (UK, "Wales", "Bangor", "Wales"),
    (UK, "Scotland", "Glasgow", "Central Scotland"),
    (UK, "Scotland", "Aberdeen", "North Scotland"),
    (UK, "England", "Carlisle", "Border"),
    (UK, "Northern Ireland", "Bangor", "Northern Ireland"),
    (UK, "Scotland", "Dumfries", "Border"),
    (UK, "England", "Croydon", "London"),
    (UK, "England", "Newport", "UK - Other"),
    (UK, "England", "london", "UK - Other"),
    (UK, "England", NOT_SET, "UK - Other"),
    ("Canada", "England", "London", "Non-UK"),
    (NOT_SET, NOT_SET, NOT_SET, "Non-UK"),
]


def test_lookup_rows() -> list[tuple]:
    return [(r, c, t, 50 + g / 4, -g / 4) for g, (_, r, c, t) in enumerate(GEO_CASES[:15])]


def event(day, time, user, sid=None, name="page_view", geo=(UK, "England", "London"), engaged=None,
          revenue=None, touch=None, shard=None, extra_params=None):
    """One raw event row in the declared nested schema.

    ``engaged`` is ``("s", text)``, ``("i", number)`` or ``("si", text, number)``.
    """
    params = []
    if sid is not None:
        params.append(("ga_session_id", (None, sid)))
    if engaged is not None:
        if engaged[0] == "s":
            params.append(("session_engaged", (engaged[1], None)))
        elif engaged[0] == "i":
            params.append(("session_engaged", (None, engaged[1])))
        else:
            params.append(("session_engaged", (engaged[1], engaged[2])))
    params.extend(extra_params or [])
    day_text = day.strftime("%Y%m%d") if isinstance(day, _dt.date) else day
    return (
        day_text,
        int(time * 1_000_000),
        name,
        user,
        params,
        None if geo is None else tuple(geo),
        None if revenue is None else (revenue,),
        None if touch is None else tuple(touch),
        shard or day_text,
    )


D1 = _dt.date(2024, 4, 1)
D2 = _dt.date(2024, 4, 2)


def golden_events() -> list[tuple]:
    """Eleven events covering sessions, NULL users, geography and touches."""
    t = {i: (s, m, g) for i, (s, m, g, _, _) in enumerate(TRAFFIC_CASES)}
    nowhere = (NOT_SET, NOT_SET, NOT_SET)
    return [
        event(D1, 1, "a", 1, "first_visit", nowhere),
        event(D1, 2, "a", 1, "view", engaged=("s", "1"), touch=t[8]),
        event(D1, 3, "a", 1, "purchase", revenue=10.50, touch=t[0]),
        event(D1, 4, "a", 2, "view", engaged=("i", 1), revenue=99.00, touch=t[13]),
        event(D1, 5, "b", None, "purchase", revenue=70.00),
        event(D1, 6, None, 7, "purchase", (UK, "Wales", "Bangor"), engaged=("s", "1"), revenue=3.00),
        event(D1, 7, None, 8, "purchase", (UK, "Wales", "Bangor")),
        event(D1, 8, "c", 1, "view", (UK, "England", "York"), engaged=("si", "0", 1)),
        event(D1, 9, "c", 1, "view", (UK, "Wales", "Cardiff")),
        event(D1, 10, "d", 1, "view", nowhere, touch=t[18]),
        event(D2, 11, "a", 1, "purchase", revenue=5.25),
    ]


GOLDEN_GEO_DAILY = [
    (D1, UK, "England", "London", "London", 2, 1, 1, 2, 1, 10.50),
    (D1, UK, "Wales", "Bangor", "Wales", 0, 0, 0, 1, 2, 3.00),
    (D1, UK, "Wales", "York", "UK - Other", 1, 1, 0, 0, 0, 0.00),
    (D1, NOT_SET, NOT_SET, NOT_SET, "Non-UK", 1, 1, 0, 0, 0, 0.00),
    (D2, UK, "England", "London", "London", 1, 1, 0, 0, 1, 5.25),
]

GOLDEN_CHANNEL_DAILY = [
    (D1, "London", "Organic Search", 1, 1, 1, 1, 10.50),
    (D1, "London", "Email", 1, 1, 1, 0, 0.00),
    (D1, "Wales", "Direct", 0, 0, 1, 2, 3.00),
    (D1, "UK - Other", "Direct", 1, 1, 0, 0, 0.00),
    (D1, "Non-UK", "Direct", 1, 1, 0, 0, 0.00),
    (D2, "London", "Direct", 1, 1, 0, 1, 5.25),
]


def events_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.WEB_EVENTS)


def lookup_frame(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else test_lookup_rows(), schemas.REGION_MAP)
