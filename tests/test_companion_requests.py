"""Batch companion answers agree with a brute-force answer per request."""

from mobiflow.plans import companions, ingest
from mobiflow.sources import tables


def _key(code):
    return code[3:10] if len(code) >= 10 else code


def _brute(rows, req, kind):
    if req.age is None:
        return 0
    if kind == "country":
        def pair(r):
            return (r.country_of_home_institution, r.country_of_host_institution)

        def texts(r):
            return (r.home_institution[3:], r.host_institution[3:])
    else:
        def pair(r):
            return (_key(r.home_institution), _key(r.host_institution))

        texts = pair
    anchors = [pair(r) for r in rows if r.age == req.age and texts(r)[0].startswith(req.home_code)
               and texts(r)[1].startswith(req.host_code)]
    if not anchors:
        return 0
    best = min(anchors)
    return sum(1 for r in rows if pair(r) == best)


def test_batch_equals_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    m = ingest.ingest_records(tables.exchange_records(spark, folder))
    requests = tables.companion_requests(spark, folder)
    rows = m.select("age", "home_institution", "host_institution", "country_of_home_institution",
                    "country_of_host_institution").collect()
    country = dict(map(tuple, companions.companions_for_requests(m, requests).collect()))
    university = dict(map(tuple, companions.university_companions_for_requests(m, requests).collect()))
    asked = requests.collect()
    assert set(country) == {r.request_id for r in asked} == set(university)
    assert any(v > 0 for v in country.values()) and any(v > 0 for v in university.values())
    for r in asked:
        assert country[r.request_id] == _brute(rows, r, "country"), r
        assert university[r.request_id] == _brute(rows, r, "university"), r
