"""A made-up paged API for the source tests: records per day come from the argument."""

import json

_CALLS: dict = {}


def transport(request, argument):
    spec = json.loads(argument)
    key = (request["day"], request["page"])
    _CALLS[key] = _CALLS.get(key, 0) + 1
    if request["day"] in spec.get("throttle", []) and _CALLS[key] <= spec.get("throttle_times", 1):
        return {"status": 429, "body": ""}
    total = spec["records"].get(request["day"], 0)
    start = (request["page"] - 1) * request["per_page"]
    ids = list(range(start, min(total, start + request["per_page"])))
    assert request["headers"].get("Authorization") == "Bearer made-up"
    return {"status": 200, "body": json.dumps([{"id": i, "day": request["day"]} for i in ids])}
