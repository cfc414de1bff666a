"""Stub forecast service that returns synthetic responses."""

import json

from gustline.sources.http_client import HttpClient


def counting_service() -> HttpClient:
    """Return a stub client that predicts the input point count at the last point's ISO timestamp."""

    def send(url: str, payload: str, timeout_s: float) -> tuple[int, str]:
        points = json.loads(payload)["data"]
        timestamp = points[-1]["ds"].replace(" ", "T")
        prediction = {"timestamp": timestamp, "temperature": len(points), "model": url}
        return 200, json.dumps({"predictions": [prediction]})

    return HttpClient(send=send)
