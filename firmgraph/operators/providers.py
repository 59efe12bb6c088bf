"""Send a request table through an external service, one partition at a time.

The service is any user-supplied callable ``request -> response text`` (a
search API client, a page fetcher, a model client). Each partition builds
its own client from ``service_factory`` (clients are rarely serialisable),
calls it row by row with optional pacing, and captures every failure as an
``error`` value instead of failing the task. Spark may run a task again, and
an action may be repeated: with a folder for ``answers``, each response is
stored there as it comes in and looked up before the next call, so no request
that was answered is sent twice. Failed requests are sent again.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import random
import re
import time
import uuid
from typing import Callable

import pandas as pd
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import types as T

RESPONSE_FIELDS = [T.StructField("response", T.StringType()), T.StructField("error", T.StringType()),
                   T.StructField("responded_at", T.TimestampType())]


class _Answers:
    """Stored responses, one small file per request, in a shared folder or any store that Arrow can open."""

    def __init__(self, folder: str):
        self.store, self.root = arrow_fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))

    def _place(self, request: str) -> tuple[str, str]:
        name = hashlib.sha256(request.encode()).hexdigest()
        return f"{self.root}/{name[:2]}", name

    def get(self, request: str) -> tuple[str, _dt.datetime] | None:
        folder, name = self._place(request)
        try:
            with self.store.open_input_stream(f"{folder}/{name}.json") as file:
                found = json.loads(file.read())
        except FileNotFoundError:
            return None
        return found["response"], _dt.datetime.fromisoformat(found["responded_at"])

    def put(self, request: str, response: str, at: _dt.datetime) -> None:
        folder, name = self._place(request)
        self.store.create_dir(folder)
        part = f"{folder}/{name}-{uuid.uuid4().hex}.part"  # a half-written answer is never read
        with self.store.open_output_stream(part) as file:
            file.write(json.dumps({"request": request, "response": response, "responded_at": at.isoformat()}).encode())
        self.store.move(part, f"{folder}/{name}.json")


def provider_lookup(requests: DataFrame, service_factory: Callable[[], Callable[[str], str]], *,
                    request_col: str = "request", partitions: int | None = None,
                    min_pause: float = 0.0, max_pause: float = 0.0, answers: str | None = None) -> DataFrame:
    """Add ``response``, ``error`` and ``responded_at`` to every request row.

    ``partitions`` bounds the number of concurrent clients (and so the total
    request rate, which is the per-partition pace times the partition count).
    ``answers`` is the URI of a folder that all workers can write to; equal requests then
    go to one worker, and only the first is sent.
    """
    if answers:
        df = requests.repartition(partitions, request_col) if partitions else requests.repartition(request_col)
    else:
        df = requests.repartition(partitions) if partitions else requests
    schema = T.StructType(df.schema.fields + RESPONSE_FIELDS)

    def run(batches):
        call = service_factory()
        known = _Answers(answers) if answers else None
        for pdf in batches:
            responses, errors, times = [], [], []
            for req in pdf[request_col]:
                stored = known.get(req) if known and req is not None else None
                if stored:
                    responses.append(stored[0])
                    errors.append(None)
                    times.append(stored[1])
                    continue
                response = error = None
                try:
                    response = call(req)
                except Exception as exc:  # captured per row, as the stored error value
                    error = f"{type(exc).__name__}: {exc}"
                responses.append(response)
                errors.append(error)
                times.append(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
                if known and req is not None and error is None:
                    known.put(req, response, times[-1])
                if max_pause > 0:
                    time.sleep(random.uniform(min_pause, max_pause))
            out = pdf.copy()
            out["response"], out["error"], out["responded_at"] = responses, errors, times
            yield out

    return df.mapInPandas(run, schema)
