"""A made-up paged API that records every request it serves in a folder given as argument."""

import json
import os
import uuid


def transport(request, argument):
    spec = json.loads(argument)
    with open(os.path.join(spec["log"], uuid.uuid4().hex), "w") as fh:
        fh.write(f"{request['day']} {request['page']}")
    total = spec["records"].get(request["day"], 0)
    start = (request["page"] - 1) * request["per_page"]
    return {"status": 200, "body": json.dumps([{"id": i} for i in range(start, min(total, start + request["per_page"]))])}
