"""The request runner with a small callable in place of a service."""

import time

from firmgraph.operators.providers import provider_lookup


def test_answers_and_errors_are_kept_whole(spark):
    def service():  # defined here, so that it travels to the workers whole
        def call(request):
            if request is None:
                raise ValueError("m" * 2000)
            return request.upper()
        return call

    requests = spark.createDataFrame([(1, "a" * 5000), (2, None), (3, "b")], "company_id long, request string")
    started = time.time()
    got = {r.company_id: r for r in provider_lookup(requests, service, partitions=1, min_pause=0.2,
                                                    max_pause=0.3).collect()}
    assert time.time() - started >= 0.6
    assert (got[1].response, got[1].error) == ("A" * 5000, None)
    assert (got[2].response, got[2].error) == (None, "ValueError: " + "m" * 2000)
    assert got[3].response == "B" and got[3].responded_at is not None


def test_no_answered_request_is_sent_twice(spark, tmp_path):
    log = str(tmp_path / "calls")

    def service():
        def call(request):
            with open(log, "a") as calls:  # counts the calls of all workers
                calls.write(request + "\n")
            if request == "fails":
                raise ValueError("no")
            return request.upper()
        return call

    requests = spark.createDataFrame([(i, r) for i, r in enumerate(["é", "b", "b", "b", "fails", None])], "id long, request string")
    asked = provider_lookup(requests, service, answers=(tmp_path / "answers").as_uri())
    first, second = (sorted((r.id, r.response, r.responded_at if r.response else None) for r in asked.collect()) for _ in range(2))
    assert first == second and [r[1] for r in first] == ["É", "B", "B", "B", None, None]
    with open(log) as calls:
        assert sorted(calls.read().split()) == ["b", "fails", "fails", "é"]
